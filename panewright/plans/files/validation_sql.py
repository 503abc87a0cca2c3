"""DuckDB SQL for the file validation job."""

from panewright.plans import shared_sql as sql

FILE_VALIDATION_GATE = f"""
    SELECT file_name, count(line_number) AS n_lines, count(*) FILTER (selected) AS n_selected,
        count(*) FILTER (fatal) AS n_fatal, min(line_number) FILTER (fatal) AS first_fatal_line,
        n_fatal = 0 AS accepted
    FROM store_files LEFT JOIN (
        SELECT file_name, line_number, {sql.IN_CITIES} AS selected,
            f IS NULL OR len(f) < 2 OR (selected AND reject_reason IS NOT NULL) AS fatal
        FROM {sql.parse_sale_lines(sql.split_file_lines("store_files", skip=1))}) USING (file_name)
    GROUP BY file_name"""
