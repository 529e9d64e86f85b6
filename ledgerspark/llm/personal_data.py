"""Personal data in texts: rules for sure finds, boosted trees for their look-alikes.

Regular expressions find e-mail and IP addresses, card and phone numbers; a match that
passes its kind's check (octets, Luhn, number of digits) is a base span and always
stays. Looser generators propose further, overlapping candidates: numbers without a
plus sign, masked at signs. Gradient-boosted trees learn from the whole corpus
how such look-alikes are written: base spans with their plus taken off or their at sign
masked are the good examples, matches that fail their kind's check the bad ones. What
only a looser generator finds is neither, so it is not learned from. A candidate is added when it scores above its kind's threshold,
calibrated on rows the trees have not seen, and overlaps no base span or better one.

Everything runs in Spark's own expressions and ML trees; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95
CHUNK = 256

# Possessive parts and look-behinds keep matching linear in the text; the matches are those of the plain patterns
# [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+, [0-9]+(\.[0-9]+){3}, [0-9]([ -]?[0-9])+ and \+[0-9][ ().0-9-]+[0-9].
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9])[0-9(][\x20().0-9-]{5,30}[0-9](?![0-9])",
}
# How people write the at sign and the dots of an address to mask it.
MASKS = [("(at)", "."), (" (at) ", "."), ("(at)", "(dot)"), (" (at) ", " (dot) ")]
FEATURES = ["kind", "length", "digits", "groups", "longest_group", "dots", "brackets", "dashes", "spaces", "after_letter", "after_quote"]


def personal_data(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and the digest cover base spans, `spans` lists all as kind:start:end by
    start and kind, comma-joined, in code points with the end exclusive. A null or
    empty text has none. Rows that repeat a doc_id each keep their own result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    model, thresholds = _fit(documents)
    spans = _candidates(documents).select("row", "doc_id", F.explode_outer("found").alias("span"))
    base = F.coalesce(F.col("span.base"), F.lit(False))
    if model is None:
        spans = spans.withColumn("chosen", F.when(base, F.array("span")))
    else:
        spans = _score(model, spans).withColumn("span", F.col("span").dropFields("value", "before"))
        sure = base
        for kind, least in thresholds.items():
            sure = sure | ((F.col("span.kind") == kind) & (F.col("score") >= least))
        spans = _free(spans.withColumn("span", F.when(sure, F.col("span")))).groupBy("row", "cluster").agg(
            F.first("doc_id").alias("doc_id"), F.collect_list(F.when(~F.col("taken"), F.struct("score", "span"))).alias("all")
        )
        best = F.filter("all", lambda c: c["span"]["base"] | ~F.exists("all", lambda o: _overlap(o["span"], c["span"]) & (_order(o) > _order(c))))
        spans = spans.select("row", "doc_id", F.transform(best, lambda c: c["span"]).alias("chosen"))
    result = spans.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.flatten(F.collect_list("chosen")).alias("all"))
    result = result.withColumn("base", F.filter("all", lambda s: s["base"]))
    kinds = F.col("base.kind")
    counts = [F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return result.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("all")).alias("spans"))


def _free(spans: DataFrame) -> DataFrame:
    """`spans` with `taken`, true for a candidate that overlaps a base span, and `cluster`.

    Free candidates that overlap, also by way of others, share a cluster; so only spans that lie
    close together are ever compared with each other, however many a text has.
    """
    start, stop = F.col("span.start"), F.col("span.stop")
    base = F.col("span.base")
    rising = Window.partitionBy("row").orderBy(start)
    falling = Window.partitionBy("row").orderBy(F.desc(start))
    upto, earlier = (Window.unboundedPreceding, Window.currentRow), (Window.unboundedPreceding, -1)
    # Both windows only look back, one from each end: frames that look ahead cost the square of the rows.
    spans = spans.withColumns({
        "until": F.max(F.when(base, stop)).over(rising.rangeBetween(*upto)),
        "next": F.min(F.when(base, start)).over(falling.rangeBetween(*upto)),
    })
    taken = ~base & ((F.coalesce("until", F.lit(0)) > start) | (F.coalesce(F.col("next") < stop, F.lit(False))))
    spans = spans.withColumn("taken", F.coalesce(taken, F.lit(True)))
    order = Window.partitionBy("row").orderBy(start, stop, "span.kind", "span.base", "score")
    loose = ~base & ~F.col("taken")
    reached = F.max(F.when(loose, stop)).over(order.rowsBetween(*earlier))
    opens = F.when(base | (F.coalesce(reached, F.lit(0)) <= start), 1).otherwise(0)
    return spans.withColumn("opens", opens).withColumn("cluster", F.sum("opens").over(order.rowsBetween(*upto)))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["stop"]) & (b["start"] < a["stop"])


def _order(chosen: Column) -> Column:
    """Better candidates compare higher: by score, then length, then place."""
    span = chosen["span"]
    return F.struct(chosen["score"], span["stop"] - span["start"], -span["start"], -span["kind"])


def _listed(spans: Column) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["stop"])))
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["stop"])), ",")


def _candidates(documents: DataFrame) -> DataFrame:
    """(row, doc_id, found): a number for each row and its proposed spans (kind, start, stop, value, before, base)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    masked = text.contains("(at)") | text.contains("[at]")
    sources = [(k, PATTERNS[name], text.contains("@") if name == "email" else text.rlike("[0-9]")) for k, name in enumerate(KINDS)]
    sources += [(KINDS.index(name), p, masked if name == "email" else text.rlike("[0-9]")) for name, p in LOOSE.items()]
    none = F.array().cast("array<string>")
    split = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        *(F.when(gate, F.split(text, p, -1)).otherwise(none).alias(f"gaps{n}") for n, (_, p, gate) in enumerate(sources)),
        *(F.when(gate, F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(none).alias(f"texts{n}") for n, (_, p, gate) in enumerate(sources)),
    )
    # The first patterns are the rules; what only a looser one finds is never a base span.
    placed = [_placed(n, kind, rule=n < len(KINDS)) for n, (kind, _, _) in enumerate(sources)]
    return split.select("row", "doc_id", F.concat(*placed).alias("found"))


def _placed(n: int, kind: int, rule: bool) -> Column:
    """Spans of one pattern's matches, from the lengths of the texts between and in them."""
    empty = F.array().cast("array<struct<start:int,value:string,before:string>>")

    def step(acc: Column, pair: Column) -> Column:
        start = acc["upto"] + F.length(pair["gap"])
        span = F.struct(start.alias("start"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(1)).alias("before"))
        worth = F.length(pair["value"]) >= 5  # no kind has a shorter span
        return F.struct(
            (start + F.coalesce(F.length(pair["value"]), F.lit(0))).alias("upto"),
            F.when(worth, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"),
        )

    def some(chunk: Column) -> Column:
        gaps, texts = (F.slice(f"{name}{n}", chunk * CHUNK + 1, F.lit(CHUNK)) for name in ("gaps", "texts"))
        return F.aggregate(F.arrays_zip(gaps.alias("gap"), texts.alias("value")), none, step)

    def join(acc: Column, chunk: Column) -> Column:
        moved = F.transform(chunk["spans"], lambda s: F.struct((s["start"] + acc["upto"]).alias("start"), s["value"].alias("value"), s["before"].alias("before")))
        return F.struct((acc["upto"] + chunk["upto"]).alias("upto"), F.concat(acc["spans"], moved).alias("spans"))

    # A growing list is copied for each match, so it grows within short chunks and then by whole chunks.
    none = F.struct(F.lit(0).alias("upto"), empty.alias("spans"))
    chunks = F.sequence(F.lit(0), F.floor(F.size(f"gaps{n}") / CHUNK).cast("int"))
    spans = F.aggregate(F.transform(chunks, some), none, join, lambda acc: acc["spans"])
    likely = {"email": lambda d: d >= 0, "ip": lambda d: d >= 4, "card": lambda d: d.between(12, 19), "phone": lambda d: d.between(7, 15)}
    kept = F.filter(spans, lambda s: likely[KINDS[kind]](F.length(_digits(s["value"]))))
    return F.transform(
        kept,
        lambda s: F.struct(
            F.lit(kind).alias("kind"),
            s["start"].alias("start"),
            (s["start"] + F.length(s["value"])).alias("stop"),
            s["value"].alias("value"),
            s["before"].alias("before"),
            (_passes(kind, s["value"]) if rule else F.lit(False)).alias("base"),
        ),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes(kind: int, value: Column) -> Column:
    """The check that a match of the kind's rule has to pass."""
    digits = _digits(value)
    if KINDS[kind] == "email":
        return F.lit(True)
    if KINDS[kind] == "ip":
        return F.forall(F.split(F.regexp_replace(value, r"(^|\.)0+(?=[0-9])", "$1"), r"\."), lambda p: F.lpad(p, 4, "0") <= "0255") & ~value.rlike(
            r"(^|\.)0*[1-9][0-9]{3}"
        )
    if KINDS[kind] == "phone":
        return F.length(digits).between(10, 15)
    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))

    def add(total: Column, at: Column) -> Column:
        digit = F.coalesce(F.substring(digits, -at, F.lit(1)).try_cast("int"), F.lit(0))
        return total + F.when(at % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.length(digits).between(14, 19) & (F.aggregate(places, F.lit(0), add) % 10 == 0)


def _features(spans: DataFrame) -> DataFrame:
    """What the trees see of `span`: its format without a leading plus, and the character before it."""
    value, before = F.ltrim(F.col("span.value"), F.lit("+")), F.col("span.before")
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    count = {"dots": r"\.", "brackets": r"[()\[\]]", "dashes": "-", "spaces": " "}
    columns = {
        "kind": F.col("span.kind"),
        "length": F.length(value),
        "digits": F.length(_digits(value)),
        "groups": F.size(groups),
        "longest_group": F.array_max(F.transform(groups, F.length)),
        **{name: F.regexp_count(value, F.lit(p)) for name, p in count.items()},
        "after_letter": before.rlike(r"[\p{L}0-9]").cast("int"),
        "after_quote": before.rlike("[\"'=/#_]").cast("int"),
    }
    return spans.withColumns({name: F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in columns.items()})


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _score(model: GBTClassificationModel, spans: DataFrame) -> DataFrame:
    scored = model.transform(_vectors(_features(spans))).withColumn("score", vector_to_array("probability")[1])
    return scored.drop(*FEATURES, "features", "rawPrediction", "probability", "prediction")


def _fit(documents: DataFrame) -> tuple[GBTClassificationModel | None, dict[int, float]]:
    """Trees and a threshold per kind, from the examples in all documents.

    Examples written alike become one row that weighs as much as all of them, so the trees'
    input grows with the number of formats and not with the corpus.
    """
    # A plain explode adds a filter on `found`, which Spark moves down so far that it splits the text anew for each chunk.
    spans = _candidates(documents).select("doc_id", F.explode_outer("found").alias("found")).select("doc_id", F.explode(_examples(F.col("found"))).alias("span"))
    keys = [*FEATURES, F.col("span.label").alias("label"), (F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(3)) != 0).alias("seen")]
    formats = _features(spans).groupBy(*keys).agg(F.count("*").cast("double").alias("weight"))
    # In a fixed order, so that reruns add up the same figures.
    rows = _vectors(formats.sortWithinPartitions(*FEATURES, "label", "seen")).checkpoint()
    seen = rows.where("seen")
    if seen.select("label").distinct().count() < 2:
        return None, {}
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="weight").fit(seen.select("label", "features", "weight"))
    held = _rank_scores(model, rows.where("not seen"))
    return model, {int(r.kind): r.least for r in held.collect()}  # a row for each kind at most


def _examples(span: Column) -> Column:
    """What a candidate teaches: (kind, value, before, label) with label 1 for personal data, none if its label is unknown."""
    email, phone = KINDS.index("email"), KINDS.index("phone")
    kind, value = span["kind"], span["value"]

    def example(kind: Column, value: Column, label: int) -> Column:
        return F.struct(kind.alias("kind"), value.alias("value"), span["before"].alias("before"), F.lit(label).alias("label"))

    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    masked = [example(kind, F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot))), 1) for at, dot in MASKS]
    # The start of any base span fails the check, so there are bad examples in every corpus.
    piece = example(kind, F.left(value, F.lit(5)), 0)
    unknown = (kind == email) | (kind == phone) & _passes(phone, value)
    return (
        F.when(span["base"] & (kind == email), F.array(*masked, piece))
        .when(span["base"] & (kind == phone), F.array(example(kind, F.ltrim(value, F.lit("+")), 1), piece))
        .when(span["base"], F.array(example(kind, value, 1), example(F.lit(phone), value, 0), piece))
        .when(~unknown, F.array(example(kind, value, 0)))
    )


def _rank_scores(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Per kind the least score from which on the held-out candidates reach PRECISION."""
    scored = model.transform(rows).select("kind", F.floor(vector_to_array("probability")[1], F.lit(3)).cast("double").alias("score"), "label", "weight")
    steps = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    return steps.select("kind", "score", (F.sum("right").over(above) / F.sum("n").over(above)).alias("precision")).where(
        F.col("precision") >= PRECISION
    ).groupBy("kind").agg(F.min("score").alias("least"))
