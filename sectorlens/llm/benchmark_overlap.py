"""Benchmark items inside documents, by a prefix-filtered join on word shingles.

Each item is cut into windows of consecutive words, and each window into its
shingles of three words.  One pass over the texts notes where shingles of the
benchmark occur.  A document holds a window only if it holds every shingle of it,
so the window's rarest shingle in the corpus is enough to find all candidates:
each place of that shingle allows one start of the window, and the window is
there exactly when all its other shingles follow at their own offsets.

Shingles are compared by a 64-bit hash, and a window needs up to eleven
overlapping ones to agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorlens.llm.exact_copies import lower_ascii
from sectorlens.llm.staging import staged

#: All characters that no word holds: ASCII but for digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Up to this many windows, with their shingles, are sent to every executor (under 1 kB each).
_BROADCAST_WINDOWS = 100_000


def words(text: Column) -> Column:
    """Lower-case words (A-Z only) of a text; none for null."""
    return F.filter(F.split(lower_ascii(text), GAP), lambda w: w != "")


def item_windows(items: DataFrame, text: str, item_id: str, window_words: int) -> DataFrame:
    """Distinct windows: ``_id``, ``_window`` (its words) and the ``_items`` that have it.

    An item of fewer words is one window.  ``_width`` is the length of its shingles.
    """
    cut = items.select(F.col(item_id).cast("string").alias("_item"), words(F.col(text)).alias("_w")).where("size(_w) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("_w") - window_words, F.lit(0)))
    return (
        cut.withColumn("_at", F.explode(starts))
        .select("_item", F.slice("_w", F.col("_at") + 1, F.lit(window_words)).alias("_window"))
        .groupBy("_window")
        .agg(F.collect_set("_item").alias("_items"))
        .withColumn("_width", F.least(F.size("_window"), F.lit(3)))
        .withColumn("_id", F.monotonically_increasing_id())
    )


def _split(text: Column) -> Column:
    """The words of a text, with an empty one before or after them where it starts or ends with a gap."""
    return F.split(lower_ascii(text), GAP)


def count_words(split: Column) -> Column:
    """How many words :func:`_split` found."""
    size = F.size(split)
    return (size - (split[0] == "").cast("int") - ((size > 1) & (split[size - 1] == "")).cast("int")).cast("long")


def _shingles(rows: DataFrame, array: str, width: int) -> DataFrame:
    """A row for each shingle of ``width`` words: its place ``_at`` and hash ``_shingle``."""
    rows = rows.where(F.size(array) >= width)
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.size(array) - width)).alias("_at"))
    hashed = F.xxhash64(F.lit(width), *(F.get(array, F.col("_at") + i) for i in range(width)))
    return rows.select(*(c for c in rows.columns if c != array), hashed.alias("_shingle"))


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur: ``_row``, ``_start``, ``_len`` and ``_items``.

    ``docs`` has ``_row`` and the words ``_w``; ``windows`` comes from :func:`item_windows`.
    """
    small = windows.count() <= _BROADCAST_WINDOWS
    spread = F.broadcast if small else lambda frame: frame
    widths = sorted(r["_width"] for r in windows.select("_width").distinct().collect())
    parts, places = [], []
    for width in widths:
        own = _shingles(windows.where(F.col("_width") == width).select("_id", "_window"), "_window", width)
        parts.append(own.withColumnRenamed("_at", "_offset"))
        known = own.select("_shingle").distinct()
        places.append(_shingles(docs, "_w", width).join(spread(known), "_shingle", "left_semi"))
    shingles, found = parts[0], places[0]
    for more, there in zip(parts[1:], places[1:], strict=True):
        shingles, found = shingles.unionByName(more), found.unionByName(there)
    shingles, found = staged(shingles, "item-shingles"), staged(found, "shingle-places")

    counts = found.groupBy("_shingle").agg(F.count(F.lit(1)).alias("_n"))
    rarest = Window.partitionBy("_id").orderBy(F.coalesce("_n", F.lit(0)), "_offset")
    prefix = (
        shingles.join(counts, "_shingle", "left")
        .withColumn("_rank", F.row_number().over(rarest))
        .where("_rank = 1")
        .select("_id", "_shingle", "_offset")
    )
    starts = found.join(spread(prefix), "_shingle").select("_row", "_id", (F.col("_at") - F.col("_offset")).alias("_start"))
    wanted = starts.distinct().join(spread(shingles), "_id").withColumn("_at", F.col("_start") + F.col("_offset"))
    agreed = wanted.join(found.distinct(), ["_row", "_at", "_shingle"]).groupBy("_row", "_start", "_id").count()
    sized = windows.select("_id", F.size("_window").alias("_len"), "_width", "_items")
    whole = agreed.join(spread(sized), "_id").where(F.col("count") == F.col("_len") - F.col("_width") + 1)
    return whole.select("_row", "_start", "_len", "_items")


def mark_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    item_text: str = "text",
    item_id: str = "item_id",
    window_words: int = 13,
    least_share: float = 0.05,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to every row.

    A document's word is hit when it lies inside any occurrence of an item's
    window.  ``items`` lists the ids of items with such windows, sorted as strings.
    A document is contaminated when it has hit words that make up at least
    ``least_share`` of its words.  Null texts have no words, null ids of items are
    left out of ``items``, and rows that share id and text share their answer.
    Columns of these names in the input are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "items", "contaminated")
    windows = staged(item_windows(items, item_text, item_id, window_words), "item-windows")
    split = _split(F.col(text))
    key = F.xxhash64(F.col(id_column).cast("string"), F.col(text))
    found = None
    if not windows.isEmpty():
        found = find_windows(docs.select(key.alias("_row"), split.alias("_w")), windows)
    out = docs.withColumn("n_words", count_words(split)).withColumn("_row", key)
    if found is None:
        out = out.withColumn("n_hit", F.lit(0).cast("long")).withColumn("items", F.array().cast("array<string>"))
    else:
        found = staged(found, "window-hits")
        so_far = Window.partitionBy("_row").orderBy("_start", "_len").rowsBetween(Window.unboundedPreceding, -1)
        end = F.col("_start") + F.col("_len")
        spans = found.select("_row", "_start", "_len").distinct()
        spans = spans.withColumn("_covered", F.coalesce(F.max(end).over(so_far), F.lit(0)))
        fresh = F.greatest(end - F.greatest("_start", "_covered"), F.lit(0))
        hit = spans.groupBy("_row").agg(F.sum(fresh).alias("n_hit"))
        named = found.select("_row", F.explode("_items").alias("_item")).distinct()
        named = named.groupBy("_row").agg(F.sort_array(F.collect_list("_item")).alias("items"))
        out = out.join(hit.join(named, "_row", "left"), "_row", "left")
        out = out.withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
        out = out.withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    enough = F.col("n_hit") * round(1 / least_share) >= F.col("n_words")
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & enough).drop("_row")


def benchmark_overlap(spark, sf_dir: str) -> DataFrame:
    """How much of each document lies in 13-word windows of benchmark items, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
