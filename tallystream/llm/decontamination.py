"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles with their offsets. A document span of the same length
*contains* the window if it matches enough of these shingles (all by default). Under any shingle ordering, such a
span must match at least one of the first few, called the window's *prefix*. The join has four steps:

1. Count the corpus frequency of the windows' shingles and use each window's rarest shingles as its prefix.
2. Join the document shingles against the prefixes only.
3. Derive the window's start position from each match. Discard the candidate if the document is shorter than the
   window or the window would be out of bounds.
4. Verify containment on the actual words, so hash collisions cannot affect the result.

The corpus is scanned twice and never shuffled. The benchmark is broadcast only if its measured size is small enough.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.frames import (
    select_id_and_text,
    map_texts,
    materialize_mapped_texts,
)
from tallystream.llm.probes import (
    TokenSieve,
    item_windows,
    extract_probes,
    filter_shingle_tokens,
)
from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import materialize, expand_struct_once

_WINDOWS_SCHEMA = "windows array<struct<words array<string>, tokens array<long>, width int, needed int>>"
_PROBES_SCHEMA = "n_words long, probes array<struct<token long, place long, lead int, context string>>"


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window_words: int | None = 13,
    shingle_words: int = 4,
    min_containment: float = 1.0,
    min_percent: int = 5,
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each input row.

    Words are runs of letters and digits, with A-Z lowercased. A window is ``window_words`` consecutive words of an
    item, or the whole item if that is None or the item is shorter. If a span matches at least the fraction
    ``min_containment`` of a window's shingles, all its words count as hits. ``spans`` lists the hits as word ranges
    ``[start, end)``. A document is contaminated if it has hits and they cover at least ``min_percent`` of its words.

    Null and empty texts have no words, and long texts are not truncated. Rows are evaluated independently, regardless
    of key. Duplicate items count once. Items with a null key produce hits but are omitted from ``item_ids``. An empty
    benchmark produces no hits.
    """
    if (
        shingle_words < 1
        or (window_words is not None and window_words < 1)
        or not 0 < min_containment <= 1
    ):
        raise ValueError(
            "windows and shingles need a word or more, and the containment must be in (0, 1]"
        )
    windowed_items = map_texts(
        select_id_and_text(benchmark, item_key, item_text),
        lambda batch: [
            item_windows(batch, window_words, shingle_words, min_containment)
        ],
        _WINDOWS_SCHEMA,
    )
    exploded = windowed_items.select(F.col("id").alias("item"), F.inline("windows"))
    windows = materialize_mapped_texts(
        exploded.withColumn("window", F.array_join("words", " ")), "item-windows"
    )

    texts = select_id_and_text(docs, key, text)
    prefixes = _build_prefix_index(windows, texts)
    token_filter = TokenSieve.of(prefixes)
    context_words = (prefixes.agg(F.max("length")).first()[0] or 1) - 1
    with_probes = map_texts(
        texts,
        lambda batch: extract_probes(batch, token_filter, context_words),
        _PROBES_SCHEMA,
    )
    doc_probes = materialize_mapped_texts(
        with_probes.withColumn("row", F.monotonically_increasing_id()), "probes"
    )

    hits = lookup_join(
        _find_window_matches(doc_probes, prefixes),
        windows.select("window", "item"),
        ["window"],
        "inner",
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        doc_probes.drop("probes")
        .join(_merge_hit_spans(hits), "row", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .select(
            F.col("id").alias(key), "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
        )
        .withColumn(
            "contaminated",
            (F.col("n_hit") > 0)
            & (100 * F.col("n_hit") >= min_percent * F.col("n_words")),
        )
    )


def _build_prefix_index(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Select the k + 1 rarest shingles of each distinct window, where k is the number of mismatches allowed."""
    distinct_windows = windows.select(
        "window", F.size("words").alias("length"), "width", "needed", "tokens"
    ).distinct()
    shingles = materialize(
        distinct_windows.selectExpr("*", "posexplode(tokens) AS (offset, token)").drop(
            "tokens"
        ),
        "shingles",
    )
    token_filter = TokenSieve.of(shingles)
    doc_tokens = map_texts(
        texts.select("text"),
        lambda batch: [filter_shingle_tokens(batch, token_filter)],
        "tokens array<long>",
    )
    token_counts = materialize_mapped_texts(
        doc_tokens.select(F.explode("tokens").alias("token")).groupBy("token").count(),
        "shingle-uses",
    )

    by_frequency = Window.partitionBy("window").orderBy(
        F.zeroifnull("count"), "token", "offset"
    )
    ranked = lookup_join(shingles, token_counts, ["token"]).withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    return materialize(
        ranked.filter("rank <= length - width + 2 - needed").drop("count", "rank"),
        "prefixes",
    )


def _find_window_matches(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each verified match of a document ``row`` and a ``window``, with its word range ``[start, end)``."""
    probes = doc_probes.select("row", "n_words", F.inline("probes"))
    candidates = lookup_join(probes, prefixes, ["token"], "inner").withColumn(
        "start", F.expr("place - offset")
    )
    in_bounds = candidates.filter(
        "length <= n_words AND start >= 0 AND start + length <= n_words"
    )
    words_sql = "struct(slice(split(context, ' '), lead - offset + 1, length) AS found, split(window, ' ') AS wanted)"
    with_words = expand_struct_once(in_bounds, F.expr(words_sql))
    match_sql = "slice(found, first, width) = slice(wanted, first, width)"
    matches = with_words.filter(
        f"size(filter(sequence(1, length - width + 1), first -> {match_sql})) >= needed"
    )
    return matches.selectExpr("row", "window", "start", "start + length AS end")


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits into spans and collect the matched item ids for each ``row``."""
    by_start = Window.partitionBy("row").orderBy("start")
    prev_end = F.max("end").over(by_start.rangeBetween(Window.unboundedPreceding, -1))
    with_starts = hits.withColumn(
        "opening",
        F.when(prev_end.isNull() | (F.col("start") > prev_end), F.col("start")),
    )
    spans = (
        with_starts.withColumn("opening", F.max("opening").over(by_start))
        .groupBy("row", F.col("opening").alias("start"))
        .agg(F.max("end").alias("end"), F.collect_set("item").alias("items"))
    )
    return spans.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias(
            "item_ids"
        ),
    )
