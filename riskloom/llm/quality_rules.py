"""Rule-based quality verdicts from column functions alone.

A base rule rejects short texts and texts made of repeated phrases.  Every other text is
judged by the words it uses: hashed one- and two-word n-grams are counted over a trusted set
and over the whole corpus, and a text is kept when its n-grams are, on average, not much
rarer in trusted text than in the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import read

BUCKETS = 1 << 16  # a power of two
PRIOR_COUNT = 8.0
LEAST_SCORE = -0.15
TRUSTED_DOCUMENTS = 20_000
_WHITE = " \t\n\x0b\x0c\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where lambdas refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _windows(hashes: Column, width: int) -> Column:
    """One hash per run of ``width`` consecutive words, from the hashes of the words."""
    length = F.greatest(F.size(hashes) - (width - 1), F.lit(0))
    runs = F.arrays_zip(*[F.slice(hashes, i + 1, length) for i in range(width)])
    return F.transform(runs, lambda run: F.xxhash64(run))


def split_words(text: Column) -> Column:
    """Words of a text: runs of characters outside ``[\\x20\\x09-\\x0D]``."""
    trimmed = F.btrim(text, F.lit(_WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(hashes: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice, from the word hashes.

    Only texts with a repeated window are searched for its places: window hashes are sorted
    together with their positions, so equal windows become neighbours.
    """
    def covered(positions: Column) -> Column:
        steps = F.transform(positions, lambda p, k: F.when(k == 0, 3).otherwise(
            F.least(F.lit(3), p - F.get(positions, k - 1))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def places(windows: Column, span: Column) -> Column:
        def repeated(order: Column) -> Column:
            place = lambda entry: entry.bitwiseAND(span - 1).cast("int")
            same = lambda entry, k: F.coalesce(
                F.get(windows, place(entry)) == F.get(windows, place(F.get(order, k))), F.lit(False))
            return F.transform(F.filter(order, lambda entry, k: same(entry, k - 1) | same(entry, k + 1)), place)
        ranked = F.transform(windows, lambda h, i: h.bitwiseAND(-span).bitwiseOR(i.cast("long")))
        return F.sort_array(_let(F.sort_array(ranked), repeated))

    def count(windows: Column) -> Column:
        span = F.pow(F.lit(2.0), F.length(F.bin(F.size(windows)))).cast("long")
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            _let(_let(span, lambda x: places(windows, x)), covered))
    return _let(_windows(hashes, 3), count)


def _bucket(value: Column) -> Column:
    return value.bitwiseAND(BUCKETS - 1).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with the log-likelihood ratio of every bucket, trusted set against whole corpus.

    Each ratio is pulled to 0 by ``PRIOR_COUNT`` expected occurrences, so n-grams that are too
    rare to tell say nothing.  The row has ``BUCKETS`` numbers whatever the size of the corpus.
    The corpus side counts every document, the trusted side at most ``TRUSTED_DOCUMENTS`` of the
    trusted ones, chosen by a hash of their ids: their ids go to the texts, and no text is moved.
    """
    sample = trusted.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
    marked = docs.join(F.broadcast(sample.limit(TRUSTED_DOCUMENTS).withColumn("trusted", F.lit(1))), "doc_id", "left")
    hashes = _word_hashes(split_words(F.coalesce("text", F.lit(""))))
    grams = marked.select(F.explode(_let(hashes, lambda x: F.concat(x, _windows(x, 2)))).alias("gram"), "trusted")
    counts = grams.groupBy(_bucket(F.col("gram")).alias("bucket")).agg(F.count("*").alias("all"), F.count("trusted").alias("good"))
    totals = counts.agg(F.sum("all").alias("all_total"), F.sum("good").alias("good_total"))
    ratio = F.log((F.col("good") + PRIOR_COUNT) / (F.col("all") * F.col("good_total") / F.col("all_total") + PRIOR_COUNT))
    scored = counts.crossJoin(F.broadcast(totals)).select("bucket", ratio.alias("ratio"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    full = every.join(scored, "bucket", "left").select("bucket", F.coalesce("ratio", F.lit(0.0)).alias("ratio"))
    return full.agg(F.transform(F.sort_array(F.collect_list(F.struct("bucket", "ratio"))), lambda x: x["ratio"]))


def quality_verdicts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add the word statistics, ``base_failed``, ``score`` and ``kept`` to every document.

    ``docs`` needs ``doc_id`` and ``text``; ``trusted`` lists the doc_ids of the trusted set.
    The columns added are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``score`` (mean log-likelihood ratio per n-gram; 0
    without words or without trusted texts) and ``kept``; columns of the same names are
    replaced.  Null texts count as empty and fail the base rule.  Repeated rows are judged alike.
    """
    text = F.coalesce("text", F.lit(""))
    numbers = log_ratios(docs.select("doc_id", "text"), trusted).first()[0]
    ratios = F.split(F.lit(",".join(f"{x:.5g}" for x in numbers)), ",").cast("array<double>")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITE)) != "")

    def summary(words: Column, hashes: Column, table: Column) -> Column:
        total = F.lit(0.0)
        for grams in (hashes, _windows(hashes, 2)):
            total = F.aggregate(grams, total, lambda s, gram: s + F.get(table, _bucket(gram)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(hashes).alias("n_repeat_words"),
            F.when(F.size(words) > 0, total / (2 * F.size(words) - 1)).otherwise(0.0).alias("score"))

    found = _let(ratios, lambda table: _let(split_words(text), lambda words: _let(
        _word_hashes(words), lambda hashes: summary(words, hashes, table))))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
    judged = docs.withColumn("_found", found)
    judged = judged.withColumns({name: F.col(f"_found.{name}") for name in names}).drop("_found")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that reviewers marked as good."""
    return read(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict for every document."""
    return quality_verdicts(read(spark, data_dir, "documents"), trusted_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
