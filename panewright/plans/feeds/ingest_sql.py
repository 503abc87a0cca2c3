"""DuckDB SQL for the ingest jobs."""

from panewright.plans import shared_sql as sql

CLEAN_MESSAGES = f"""
    SELECT seq, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, {sql.DECODED_LINE} AS line
    FROM store_messages"""

PARSE_SALES = f"""
    SELECT seq, make_timestamp(t) AS arrival_ts, store_id, store_location, product_id,
        product_category, pieces_sold, buy_rate, sell_price, make_timestamp(e) AS event_ts, profit
    FROM {sql.LIVE_SALES}
    UNION ALL BY NAME
    SELECT seq, make_timestamp(t) AS arrival_ts, reject_reason
    FROM {sql.SALE_LINES} WHERE reject_reason IS NOT NULL"""

PARSE_GAME = f"""
    SELECT seq, make_timestamp(t) AS arrival_ts, {sql.BATTLE_KEY}, winner_rank, winner_map,
        loser_id, loser_name, loser_team_id, loser_team_name, loser_weapon, loser_rank, loser_map,
        battle_time
    FROM {sql.LIVE_BATTLES}
    UNION ALL BY NAME
    SELECT seq, make_timestamp(t) AS arrival_ts, reject_reason
    FROM {sql.BATTLE_LINES} WHERE reject_reason IS NOT NULL"""
