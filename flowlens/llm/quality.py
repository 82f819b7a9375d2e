"""Quality rules: fixed limits, then robust outliers of each language and source.

Every document becomes a short vector of transformed text statistics. For each
language and source, a minimum-covariance-determinant estimate describes the
dense majority of its documents, and documents far from it by Mahalanobis
distance are rejected. The fewer documents a source has, the more its estimate
leans on that of its language. All of it is built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.text import ASCII_SPACE
from flowlens.llm.workspace import Workspace
from flowlens.plans.joins import checked_broadcast

WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Transformed statistics, each with the spread that ordinary writing has in any case. The
#: estimate never takes a smaller one, so a single symbol among texts without any is no outlier.
STATISTICS = {"log_words": 0.5, "word_length": 0.35, "symbol_share": 0.04, "dup_line_share": 0.08, "repeat_share": 0.08}
NAMES = list(STATISTICS)
#: Share of a group's documents that the estimate rests on.
SUPPORT = 0.75
#: Concentration steps; the determinant falls with each, and the last ones hardly move it.
STEPS = 4
#: Scale of a normal sample's covariance to that of its inner SUPPORT, and of its part within
#: REWEIGHT_DISTANCE (the chi-square point of 97.5% for five statistics), which ends the fit.
CORE_CONSISTENCY, REWEIGHT_DISTANCE, REWEIGHT_CONSISTENCY = 1.41, 12.83, 1.055
#: Documents that a source needs to weigh as much as its language in its estimate, and a language as all languages.
PRIOR = 200
#: Squared distance beyond which a document is rejected. With five normal statistics, about one
#: ordinary document in 10 million would lie there; text statistics have heavier tails.
MAX_DISTANCE = 42.0


def measure(docs: DataFrame) -> DataFrame:
    """Add a struct ``quality`` with the counts of each whole text (null: no words)."""
    text = F.coalesce("text", F.lit(""))
    kept = docs.columns
    parts = docs.withColumn("_solid", F.regexp_replace(text, ASCII_SPACE, "")).withColumn(
        "_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))).withColumn(
        "_words", F.array_remove(F.split(text, ASCII_SPACE), ""))
    return _with_repeats(parts).select(*kept, F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length("_solid").cast("long").alias("word_chars"),
        (F.length("_solid") - F.length(F.regexp_replace("_solid", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("_starts")).cast("long").alias("n_repeat_words"),
    ).alias("quality"))


def _with_repeats(parts: DataFrame) -> DataFrame:
    """Add ``_starts``: where the three-word windows begin that a text holds twice or more, in order.

    Texts with a repeated window sort theirs by hash, so that equal ones are
    neighbours: the cost grows as n log n, however repetitive a text is.
    """
    words, windows, ranked = F.col("_words"), F.col("_windows"), F.col("_ranked")
    count = F.size(words) - 2
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    hashed = parts.withColumn("_windows", F.transform(
        starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    nothing = F.array().cast("array<struct<hash:bigint,start:int>>")
    return hashed.withColumn("_ranked", F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(
        F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))).otherwise(nothing)).withColumn(
        "_starts", F.sort_array(F.transform(F.filter(ranked, lambda w, i: (w["hash"] == F.get(ranked, i - 1)["hash"]) | (
            w["hash"] == F.get(ranked, i + 1)["hash"])), lambda w: w["start"])))


def _covered(starts: Column) -> Column:
    """Words within three-word windows at the given start positions, each counted once."""
    state = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    return F.aggregate(starts, state, lambda s, start: F.struct(
        (s["words"] + F.least(F.lit(3), start - s["last"])).alias("words"), start.alias("last")), lambda s: s["words"])


def _failed(q: Column) -> Column:
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEAT_PERCENT * q["n_words"])


def _statistics(q: Column) -> list[Column]:
    words, chars = F.greatest(q["n_words"], F.lit(1)), F.greatest(q["word_chars"], F.lit(1))
    return [F.log(words.cast("double")), q["word_chars"] / words, F.sqrt(q["n_symbols"] / chars),
            F.sqrt(q["n_dup_lines"] / words), q["n_repeat_words"] / words]


def _source() -> list[Column]:
    return [F.coalesce("lang", F.lit("")).alias("_lang"), F.coalesce("source", F.lit("")).alias("_source")]


def _pool(*parts: str) -> Column:
    """The name of the documents of a source, of a language or, without ``parts``, of all."""
    return F.concat_ws("\n", F.lit(len(parts)), *parts)


def _distance(values: list[Column]) -> Column:
    """Squared Mahalanobis distance, given a row's means m0.. and the inverse factor's entries i00.."""
    off = [x - F.col(f"m{i}") for i, x in enumerate(values)]
    parts = [reduce(lambda a, b: a + b, [F.col(f"i{i}{j}") * off[j] for j in range(i + 1)]) for i in range(len(off))]
    return reduce(lambda a, b: a + b, [part * part for part in parts])


def _inverse_factor(moments: DataFrame) -> DataFrame:
    """From covariances c00, c10, .. the inverse i00, i10, .. of their Cholesky factor."""
    size = range(len(NAMES))
    out = moments
    for i in size:
        for j in range(i + 1):
            rest = reduce(lambda a, b: a - b, [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)], F.col(f"c{i}{j}"))
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    for j in size:
        for i in range(j, len(NAMES)):
            above = reduce(lambda a, b: a - b, [F.col(f"l{i}{k}") * F.col(f"i{k}{j}") for k in range(j, i)],
                           F.lit(1.0 if i == j else 0.0))
            out = out.withColumn(f"i{i}{j}", above / F.col(f"l{i}{i}"))
    return out.drop(*[f"{kind}{i}{j}" for kind in "cl" for i in size for j in range(i + 1)])


def _blended(own: DataFrame, wider: DataFrame, on: str) -> DataFrame:
    """``own`` estimates (with their number of documents, n) mixed with those of the wider pool that ``on`` names.

    The mixture is that of PRIOR documents of the wider pool with the n own ones,
    so no verdict hinges on the size of a source.
    """
    size = range(len(NAMES))
    n = F.coalesce("own.n", F.lit(0))
    share = n / (n + PRIOR)

    def mixed(name: str) -> Column:
        return F.coalesce(share * F.col(f"own.{name}") + (1 - share) * F.col(f"wider.{name}"), f"wider.{name}", f"own.{name}")

    def apart(i: int) -> Column:
        return F.coalesce(F.col(f"own.m{i}") - F.col(f"wider.m{i}"), F.lit(0.0))

    joined = own.alias("own").join(wider.alias("wider"), F.col(f"own.{on}") == F.col("wider._pool"), "left")
    kept = [F.col(f"own.{c}") for c in own.columns if c[0] == "_"]
    return joined.select(*kept, *[mixed(f"m{i}").alias(f"m{i}") for i in size],
                         *[(mixed(f"c{i}{j}") + share * (1 - share) * apart(i) * apart(j)).alias(f"c{i}{j}")
                           for i in size for j in range(i + 1)])


def _moments(rows: DataFrame, consistency: float) -> DataFrame:
    """Means and covariances of each pool. ``consistency`` makes up for the tails that were left out."""
    floors = list(STATISTICS.values())
    covariances = []
    for i in range(len(NAMES)):
        for j in range(i + 1):
            value = consistency * F.covar_pop(f"x{i}", f"x{j}")
            covariances.append((value + floors[i] ** 2 if i == j else value).alias(f"c{i}{j}"))
    return rows.groupBy("_pool").agg(F.count("*").alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in range(len(NAMES))],
                                     *covariances)


def fit(ws: Workspace, measured: DataFrame) -> DataFrame:
    """The robust centre and scatter of each source (_lang, _source) of ``measured`` (lang, source, quality).

    Only documents within the fixed limits count. Each is part of three pools: its source, its language and all.
    Estimates go to the documents, so that even the pool of all is summed up where its documents are.
    """
    values = [value.alias(f"x{i}") for i, value in enumerate(_statistics(F.col("quality")))]
    sources = measured.select(*_source(), "quality")
    pools = F.explode(F.array(_pool("_lang", "_source"), _pool("_lang"), _pool())).alias("_pool")
    rows = ws.save(sources.where(~_failed(F.col("quality"))).select(pools, *values))
    size = range(len(NAMES))
    floors = list(STATISTICS.values())
    # Start at the medians, with independent spreads from the median deviation.
    centre = ws.save(rows.groupBy("_pool").agg(*[F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in size]))
    spread = rows.join(checked_broadcast(centre), "_pool").groupBy("_pool").agg(
        *[F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"m{i}")), 0.5).alias(f"s{i}") for i in size])
    model = ws.save(centre.join(spread, "_pool").select(
        "_pool", *[f"m{i}" for i in size],
        *[(1 / F.greatest(1.4826 * F.col(f"s{i}"), F.lit(floors[i])) if i == j else F.lit(0.0)).alias(f"i{i}{j}")
          for i in size for j in range(i + 1)]))
    for _ in range(STEPS):
        near = rows.join(checked_broadcast(model), "_pool").select("_pool", *[f"x{i}" for i in size],
                                                _distance([F.col(f"x{i}") for i in size]).alias("d"))
        edge = ws.save(near.groupBy("_pool").agg(F.percentile_approx("d", SUPPORT).alias("edge")))
        model = ws.save(_inverse_factor(_moments(near.join(checked_broadcast(edge), "_pool").where("d <= edge"), CORE_CONSISTENCY)))
    near = rows.join(checked_broadcast(model), "_pool").select("_pool", *[f"x{i}" for i in size],
                                            _distance([F.col(f"x{i}") for i in size]).alias("d"))
    found = ws.save(_moments(near.where(F.col("d") <= REWEIGHT_DISTANCE), REWEIGHT_CONSISTENCY))
    names = sources.select("_lang", "_source").distinct()
    languages = names.select(_pool("_lang").alias("_pool"), _pool().alias("_wider")).distinct().join(found, "_pool", "left")
    own = names.select("*", _pool("_lang", "_source").alias("_pool"), _pool("_lang").alias("_wider")).join(found, "_pool", "left")
    return ws.save(_inverse_factor(_blended(own, _blended(languages, found, "_wider"), "_wider")).drop("_pool", "_wider"))


def judge(measured: DataFrame, model: DataFrame) -> DataFrame:
    """Add distance, base_failed and kept to the struct ``quality`` of each row."""
    columns = [c for c in measured.columns if c != "quality"]
    q = F.col("quality")
    far = F.coalesce(_distance(_statistics(q)), F.lit(0.0))
    return measured.select("*", *_source()).join(
        checked_broadcast(model), ["_lang", "_source"], "left").select(*columns, q.withField(
        "distance", far).withField("base_failed", _failed(q)).withField(
        "kept", ~_failed(q) & (far <= MAX_DISTANCE)).alias("quality"))


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and distance. Null and empty texts have no words and fail.
    A null language or source counts as a value of its own. Repeated rows are
    each judged, alike. Other columns are ignored.
    """
    ws = Workspace(docs.sparkSession, "quality")
    measured = ws.save(measure(docs.select("doc_id", "lang", "source", "text")).drop("text"))
    judged = judge(measured, fit(ws, measured))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")])


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are."""
    ws = Workspace(docs.sparkSession, "quality")
    own = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]
    measured = ws.save(measure(docs.select(*own, "text", "lang", "source")).drop("text"))
    kept = judge(measured, fit(ws, measured.select("lang", "source", "quality"))).where("quality.kept")
    return kept.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])
