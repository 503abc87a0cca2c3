import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from panewright.llm import frames, line_dedup, rare_words, word_edits
from panewright.llm.line_dedup import dedup_lines
from tests.llm import support
from tests.llm.support import mutate_words, connected_components, table, words

pytestmark = [pytest.mark.concurrent, pytest.mark.usefixtures("only_built_ins")]


def edit_distance(left: tuple, right: tuple) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_dedup(texts: list[str], percent: int) -> list[str]:
    def normalize(line: str) -> tuple[str, ...]:
        return tuple(re.findall(r"\w+", line.lower()))

    lines = {normalize(line) for text in texts for line in text.split("\n")} - {()}
    max_edits = {
        pair: (100 - percent) * max(map(len, pair)) // 100
        for pair in combinations(lines, 2)
    }
    candidates = (
        (a, b) for (a, b), limit in max_edits.items() if len(set(a) - set(b)) <= limit
    )
    components = connected_components(
        lines, (pair for pair in candidates if edit_distance(*pair) <= max_edits[pair])
    )
    seen = set()

    def should_keep(line: str) -> bool:
        component = components.get(normalize(line))
        is_new = component not in seen
        seen.add(component)
        return component is None or is_new

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def fuzzy_corpus() -> list[str]:
    """Build texts with near-duplicate clusters, chained edits, and shuffled or repeated words."""
    rng = random.Random(3)
    lines = [words(rng, rng.randint(1, 30)) for _ in range(100)]
    for original in (words(rng, size) for size in (12, 40, 60)):
        lines += [mutate_words(rng, original, rng.randint(0, 2)) for _ in range(40)]
        lines += [rng.sample(original, len(original))] * 2
    variant = words(rng, 50)
    lines += [variant := mutate_words(rng, variant, 1) for _ in range(30)]
    lines += [["again"] * count for count in (1, 2, 4, 5, 6, 20, 24, 30, 38, 60)] + [
        ["***"]
    ] * 3
    rng.shuffle(lines)
    return [
        "\n".join(map(" ".join, lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]


@pytest.mark.parametrize(
    "percent, tile, broadcast_bytes", [(80, 256, 2**25), (80, 3, -1), (50, 256, 2**25)]
)
def test_matches_brute_force_dedup(spark, monkeypatch, percent, tile, broadcast_bytes):
    monkeypatch.setattr(line_dedup, "TILE", tile)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = fuzzy_corpus()
    deduped = dedup_lines(table(spark, enumerate(texts)), min_similarity=percent / 100)
    support.assert_native_plan(deduped)
    expected = brute_force_dedup(texts, percent)
    assert [row.text for row in sorted(deduped.collect())] == expected
    assert expected != brute_force_dedup(texts, 100)


def test_handles_edge_case_rows(spark):
    long_line = words(random.Random(1), 60_000)
    rows = [
        (5, "Hello, World!\n\n---\nhello   world\nOwn line"),
        (5, "Hello, World!\n\n---\nhello   world\nOwn line"),
        (6, "HELLO WORLD.\r\n---\nÉté\néte"),
        (7, "own line"),
        (None, "été\nunnamed"),
        (8, None),
        (9, ""),
        (10, " ".join(long_line)),
        (11, " ".join(long_line[:30_000] + long_line[:1] + long_line[30_000:])),
        (12, "\n".join(["many"] * 50_000)),
    ]
    deduped = dedup_lines(
        support.with_conflicting_columns(table(spark, rows), "n_lines")
    ).collect()
    assert support.preserves_conflicting_columns(deduped)
    actual = [
        (row.doc_id, row.text, row.n_lines, row.n_lines_removed) for row in deduped
    ]
    assert sorted(actual, key=lambda row: row[0] or 0) == [
        (None, "unnamed", 2, 1),
        *[(5, "Hello, World!\n\n---\nOwn line", 5, 1)] * 2,
        (6, "---\nÉté\néte", 4, 1),
        (7, "", 1, 1),
        (8, None, 0, 0),
        (9, "", 1, 0),
        (10, rows[7][1], 1, 0),
        (11, "", 1, 1),
        (12, "many", 50_000, 49_999),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).collect() == []


def test_matches_exactly_the_pairs_within_edit_threshold(spark):
    rng, texts = random.Random(5), []
    for length in [*range(3, 42), 93] * 12:
        original = words(rng, length)
        variant = list(original)
        for _ in range(length // 5 + rng.randint(0, 1)):
            pos, (removed, added) = rng.randrange(len(variant)), rng.choice(
                [(1, 1), (1, 0), (0, 1)]
            )
            variant[pos : pos + removed] = words(rng, added)
        texts.append(f"{' '.join(original)}\n{' '.join(variant)}")
    deduped = sorted(dedup_lines(table(spark, enumerate(texts))).collect())
    assert [row.text for row in deduped] == [
        brute_force_dedup([text], 80)[0] for text in texts
    ]
    assert {row.n_lines_removed for row in deduped} == {0, 1}


def test_similarity_threshold_is_inclusive(spark):
    rows = [("a b c d e", "a b x d e"), ("a b c d e", "a x c y e")]
    pairs = table(spark, rows, "a string, b string")
    left, right = (
        word_edits.word_symbols(word_edits.extract_normalized_words(col(c)))
        for c in "ab"
    )
    max_edits = word_edits.max_edit_distance(lit(5), lit(5), 0.8)
    assert pairs.select(
        word_edits.within_edit_distance(left, right, max_edits)
    ).collect() == [(True,), (False,)]


def test_shared_passage_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(7)
    pair_counts = []
    original_similar = line_dedup._similar
    passage = words(rng, 20)
    lines = [words(rng, 10) + passage + words(rng, 10) for _ in range(300)]
    texts = [
        " ".join(line)
        for line in lines + [mutate_words(rng, line, 8) for line in lines[:20]]
    ]

    def spy_similar(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar(pairs, *args)

    monkeypatch.setattr(line_dedup, "_similar", spy_similar)
    deduped = sorted(dedup_lines(table(spark, enumerate(texts))).collect())
    assert [row.text for row in deduped] == texts[:300] + [""] * 20
    assert sum(pair_counts) < len(texts)


@pytest.mark.parametrize("percent", [80, 50])
def test_rare_word_matching_alone_finds_all_duplicates(spark, monkeypatch, percent):
    monkeypatch.setattr(line_dedup, "_COMMON", 1)
    monkeypatch.setattr(line_dedup, "TILE", 3)
    rng, pairs = random.Random(11), []
    for length in [*range(2, 30), 50, 75] * 6:
        original = rng.choices(words(rng, rng.choice([3, length, 200])), k=length)
        variant = list(original)
        for _ in range(length * (100 - percent) // 100 + rng.randint(0, 1)):
            pos, (removed, added) = rng.randrange(length), rng.choice(
                [(1, 1), (1, 0), (0, 1)]
            )
            variant[pos : pos + removed] = words(rng, added)
        suffixed_lines = (
            [f"{word}{len(pairs)}" for word in line] for line in (original, variant)
        )
        pairs.append("\n".join(map(" ".join, suffixed_lines)))
    texts = fuzzy_corpus()
    deduped = dedup_lines(
        table(spark, enumerate(texts + pairs)), min_similarity=percent / 100
    )
    expected = brute_force_dedup(texts, percent) + [
        brute_force_dedup([text], percent)[0] for text in pairs
    ]
    assert [row.text for row in sorted(deduped.collect())] == expected


def test_shared_passage_of_rare_words_yields_few_candidates(spark, monkeypatch):
    rng = random.Random(13)
    candidate_counts = []
    original_matches = rare_words.matches
    passage = words(rng, 10)
    common_words = words(rng, 500)
    lines = [passage + rng.sample(common_words, 10) for _ in range(150)]
    # This line makes every common word more frequent than the words in the passage.
    lines.append(common_words * 160)
    texts = [" ".join(line) for line in lines]

    def spy_matches(candidates):
        candidate_counts.append(
            candidates.select("one.serial", "other.serial")
            .toDF("a", "b")
            .distinct()
            .count()
        )
        return original_matches(candidates)

    monkeypatch.setattr(rare_words, "matches", spy_matches)
    deduped = sorted(dedup_lines(table(spark, enumerate(texts))).collect())
    assert [row.text for row in deduped] == texts
    assert 0 < sum(candidate_counts) < 150 * 149 / 2 / 5


def test_lines_dominated_by_shared_passage_avoid_all_pairs_join(spark, monkeypatch):
    rng = random.Random(19)
    candidate_counts = []
    original_matches = rare_words.matches
    passage = words(rng, 60)
    lengths = [rng.randint(13, 18) for _ in range(400)]
    prefixes = (
        [f"{word}{n}" for word in words(rng, size)]
        for n, size in enumerate([15, *lengths])
    )
    texts = [" ".join(prefix + passage) for prefix in prefixes]

    def spy_matches(candidates):
        candidate_counts.append(candidates.count())
        return original_matches(candidates)

    monkeypatch.setattr(rare_words, "matches", spy_matches)
    deduped = sorted(dedup_lines(table(spark, enumerate(texts))).collect())
    assert [row.n_lines_removed for row in deduped] == [
        0,
        *(int(n <= 15) for n in lengths),
    ]
    assert sum(candidate_counts) < len(texts)


def test_merges_cluster_when_most_frequent_line_is_too_long_to_match(
    spark, monkeypatch
):
    rng = random.Random(29)
    candidate_counts = []
    original_matches = rare_words.matches
    passage = words(rng, 56)
    cluster = [" ".join(words(rng, rng.randint(11, 14)) + passage) for _ in range(32)]
    texts = cluster + [" ".join(words(rng, 16) + passage)] * 2

    def spy_matches(candidates):
        candidate_counts.append(candidates.count())
        return original_matches(candidates)

    monkeypatch.setattr(rare_words, "matches", spy_matches)
    monkeypatch.setattr(rare_words, "_SAMPLE_STEP", 1)
    deduped = sorted(dedup_lines(table(spark, enumerate(texts))).collect())
    assert [row.doc_id for row in deduped if row.text] == [0, len(cluster)]
    assert sum(candidate_counts) < len(texts)


def test_cluster_without_matching_hub_avoids_all_pairs_join(spark, monkeypatch):
    rng = random.Random(31)
    candidate_counts = []
    original_matches = rare_words.matches
    passage = words(rng, 56)
    cluster = [" ".join(words(rng, 14) + passage) for _ in range(600)]
    # The most frequent line is also the shortest, but its unique words are a suffix, not a prefix.
    texts = cluster + [" ".join(passage + list("0123456789x"))] * 2

    def spy_matches(candidates):
        candidate_counts.append(candidates.count())
        return original_matches(candidates)

    monkeypatch.setattr(rare_words, "matches", spy_matches)
    deduped = sorted(dedup_lines(table(spark, enumerate(texts))).collect())
    assert [row.doc_id for row in deduped if row.text] == [0, len(cluster)]
    assert sum(candidate_counts) < 10 * len(texts)


def test_iterative_matching_agrees_with_brute_force(spark, monkeypatch):
    pairs_with_hubs = line_dedup._pairs_with_hubs
    monkeypatch.setattr(line_dedup, "_COMMON", 1)
    monkeypatch.setattr(line_dedup, "_MEETINGS_PER_POSTING", 0)
    monkeypatch.setattr(
        line_dedup, "_pairs_with_hubs", lambda *args: pairs_with_hubs(*args).limit(0)
    )
    texts = fuzzy_corpus()
    deduped = sorted(dedup_lines(table(spark, enumerate(texts))).collect())
    assert [row.text for row in deduped] == brute_force_dedup(texts, 80)


def test_finds_all_duplicates_with_edited_and_repeated_passage_words(
    spark, monkeypatch
):
    pairs_with_hubs = line_dedup._pairs_with_hubs
    monkeypatch.setattr(line_dedup, "_COMMON", 1)
    monkeypatch.setattr(
        line_dedup, "_pairs_with_hubs", lambda *args: pairs_with_hubs(*args).limit(0)
    )
    monkeypatch.setattr(rare_words, "_SAMPLE_STEP", 1)
    rng, texts = random.Random(23), []
    for doc_id in range(60):
        vocab = [f"{word}{doc_id}" for word in words(rng, rng.choice([4, 12, 40]))]
        passage = rng.choices(vocab, k=rng.randint(8, 30))
        lines = []
        for _ in range(8):
            line = rng.choices(vocab, k=rng.randint(0, len(passage) // 2)) + passage
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(line))
                line[pos : pos + rng.randint(0, 1)] = rng.choices(
                    vocab, k=rng.randint(0, 1)
                )
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    deduped = sorted(dedup_lines(table(spark, enumerate(texts))).collect())
    assert [row.text for row in deduped] == [
        brute_force_dedup([text], 80)[0] for text in texts
    ]


def test_edit_distance_bounds_agree_with_exact_distance(spark):
    rng, rows = random.Random(17), []
    for _ in range(1500):
        left = rng.choices(range(rng.choice([2, 5, 100])), k=rng.randint(1, 25))
        right = list(left)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(right))
            right[pos : pos + rng.randint(0, 2)] = rng.choices(
                range(100), k=rng.randint(0, 2)
            )
        distance = edit_distance(left, right := right or [0])
        rows += [
            (left, right, n, n >= distance) for n in (max(distance - 1, 0), distance)
        ]
    pairs = table(spark, rows, "a array<int>, b array<int>, n int, expected boolean")
    is_match = word_edits.codes_within_edit_distance(col("a"), col("b"), col("n"))
    assert pairs.where(~is_match.eqNullSafe(col("expected"))).collect() == []


def test_filtering_by_many_serials_uses_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 20_000)
    lines = spark.range(2**33 - 15_000, 2**33 + 15_000).toDF("serial")
    serials = lines.where("serial % 3 = 0")
    with frames.Workspace(spark) as workspace:
        filtered = line_dedup._filter_by_serials(lines, serials, workspace)
        assert "strategy=broadcast" in support.get_optimized_plan(filtered)
        assert sorted(filtered.collect()) == sorted(serials.collect())


def test_limits_passages_per_line_with_many_boilerplate_phrases(spark):
    # Each synthetic line contains four phrases, none of which fills the line's quota alone.
    rng = random.Random(37)
    phrases = [[word.ljust(20, "x") for word in words(rng, 5)] for _ in range(12)]
    lines = [
        [word for phrase in rng.sample(phrases, 4) for word in words(rng, 20) + phrase]
        + words(rng, 1)
        for _ in range(200)
    ]
    docs = table(
        spark, enumerate(map(" ".join, lines)), "doc long, text string"
    ).coalesce(1)
    with frames.Workspace(spark) as workspace:
        occurrences = workspace.save(line_dedup._extract_line_occurrences(docs, 0.8))
        passages = line_dedup._find_gram_matches(occurrences, 0.8, workspace)[
            1
        ].collect()
    assert len({row.serial for row in passages}) == len(lines)
    assert len(passages) <= 2 * len(lines)


def test_finds_all_duplicates_among_boilerplate_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_COMMON", 3)
    rng, texts = random.Random(41), []
    for doc_id in range(150):
        phrases = [
            [f"{word}{doc_id}" for word in words(rng, rng.randint(2, 6))]
            for _ in range(6)
        ]
        lines = []
        for _ in range(4):
            line = [
                word
                for phrase in rng.choices(phrases, k=rng.randint(2, 9))
                for word in phrase
            ]
            lines += [line, mutate_words(rng, line, len(line) // 5 + rng.randint(0, 1))]
        texts.append("\n".join(map(" ".join, lines)))
    deduped = sorted(dedup_lines(table(spark, enumerate(texts))).collect())
    assert [row.text for row in deduped] == [
        brute_force_dedup([text], 80)[0] for text in texts
    ]


@pytest.mark.alone
def test_workspace_can_disable_dictionary_encoding(spark):
    with frames.Workspace(spark, line_dedup._PLAIN_NUMBERS) as workspace:
        (path,) = workspace.save(
            spark.range(0, 1000, 1, 1).selectExpr("id % 3 AS n")
        ).inputFiles()
        assert not pq.read_metadata(path).row_group(0).column(0).has_dictionary_page
    assert spark.conf.get("parquet.enable.dictionary", None) is None
