"""Personal data in texts: fixed patterns, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  They are the
seeds of a bootstrapped search: the words that stand before seeds are scored by how often
an identifier follows them, identifiers gain trust from the words before them, and both
scores are updated in turns.  Identifiers that gained trust count like seeds, so they lead
to further words.  Words that predict an identifier reliably then also mark those that no
pattern describes.  Everything runs as built-in Spark expressions.

``locate`` lists the identifiers of all texts, ``learn_contexts`` learns from this list,
and ``find`` and ``redact`` apply both to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsift.llm.common import written

# Possessive forms of the plain patterns: same matches, but linear on long runs.
_EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = {"email": _EMAIL, "ip": _IP, "card": _CARD, "phone": _PHONE}
KINDS = tuple(PATTERNS)
# Words of at least six letters, digits and joiners that hold a digit or an at sign.
_IDENTIFIER = (r"(?<![\p{L}\p{N}_.@+-])(?=[\p{L}_.+-]*+[\p{N}@])[\p{L}\p{N}_@+][\p{L}\p{N}_.@+-]{4,}(?<=[\p{L}\p{N}])")
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# Places within a word where a label can end: all but those between two letters or digits of a kind.
_SEAM = (r"(?s)(?<=.)(?=.)(?!(?<=[a-z])[a-z]|(?<=[0-9])[0-9]|(?<=[\p{L}\p{N}&&[^a-z0-9]])[\p{L}\p{N}&&[^a-z0-9]])")
_REACH = 48  # code points before an identifier that are searched for the word before it
_SPAN = "array<struct<kind:string,start:int,end:int>>"


def _matches(text: Column, pattern: str, kind: str | None) -> Column:
    """Leftmost matches that do not overlap, with the length of the text between them and
    the word before.

    The word before begins after white space or with the text, and may touch the match; what
    touches an earlier match is no word."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(values)), values,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def describe(pair: Column, place: Column) -> Column:
        marked = F.when(place > 0, F.concat(F.lit("\x01"), pair["gap"])).otherwise(pair["gap"])
        before = F.regexp_extract(F.right(marked, F.lit(_REACH)), r"(?<!\S)([^\s\x01]\S*+)\s*+$", 1)
        return F.struct(F.lit(kind).cast("string").alias("kind"), place.alias("place"), F.length(pair["gap"]).alias("gap"),
                        F.length(pair["value"]).alias("size"), pair["value"].alias("value"), F.lower(before).alias("before"))

    return F.transform(pairs, describe)


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _keyed(docs: DataFrame, ids: str, text: str) -> DataFrame:
    """``row`` (all columns), ``doc_id, text`` and ``mark``, a hash of the text."""
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(F.struct("*").alias("row"), F.col(ids).cast("long").alias("doc_id"), content.alias("text"),
                       F.xxhash64(content).alias("mark"))


def locate(docs: DataFrame, folder: str) -> DataFrame:
    """All identifiers in texts: those that fit a pattern, with its kind, and other words
    that look like one and overlap none of these, with a null kind.

    Rows hold an id and a text, in this order.  Returns doc_id, mark (a hash of the text),
    copies (how many equal rows there are), kind, start, end (code points, end exclusive),
    value, and the word before in lower case.  Null and empty texts hold none.  Places
    follow from running sums over the matches of a text, so that work grows in proportion
    to their number."""
    found = F.concat(*(_matches(F.col("text"), pattern, kind) for kind, pattern in PATTERNS.items()),
                     _matches(F.col("text"), _IDENTIFIER, None))
    # A condition on the matches themselves would search every text twice.
    texts = _keyed(docs, *docs.columns[:2]).where(F.col("text").rlike(r"[\p{N}@]")).select("doc_id", "mark", found.alias("found"))
    texts = texts.groupBy("doc_id", "mark").agg(F.first("found").alias("found"), F.count("*").alias("copies"))
    one_text = Window.partitionBy("doc_id", "mark")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("doc_id", "mark", "kind").orderBy("place")).cast("int")
    spans = (texts.select("doc_id", "mark", "copies", F.explode("found").alias("s")).select("doc_id", "mark", "copies", "s.*")
             .withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).where(_is_valid(F.col("kind"), F.col("value")))
             .withColumn("reached", F.max(F.when(F.col("kind").isNotNull(), F.col("end"))).over(one_text.orderBy("start")))
             .withColumn("next", F.min(F.when(F.col("kind").isNotNull(), F.col("start"))).over(one_text.orderBy(F.desc("start")))))
    apart = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("next", "end") >= F.col("end"))
    return written(spans.where(F.col("kind").isNotNull() | apart)
                   .select("doc_id", "mark", "copies", "kind", "start", "end", "value", "before"), f"{folder}/spans")


def _uses(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``before, uses``: how often each of ``words`` stands in the texts, alone or with
    something glued to its end."""
    text = F.coalesce(F.col(docs.columns[1]).cast("string"), F.lit(""))
    tokens = docs.select(F.explode(F.split(F.lower(text), r"\s+")).alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    pieces = F.split(F.left("token", F.lit(_REACH + 1)), _SEAM, -1)
    starts = F.transform(F.sequence(F.lit(1), F.size("pieces")), lambda i: F.array_join(F.slice("pieces", 1, i), ""))
    return (tokens.withColumn("pieces", pieces).select(F.explode(starts).alias("before"), "n")
            .join(words, "before", "left_semi").groupBy("before").agg(F.sum("n").alias("uses")))


def learn_contexts(docs: DataFrame, spans: DataFrame, folder: str, least: int = 5, confidence: float = 0.8,
                   rounds: int = 3) -> DataFrame:
    """``before, kind``: words that reliably stand before identifiers, and what follows them.

    ``docs`` hold an id and a text, in this order; ``spans`` are what ``locate`` found in
    them.  A word's score is the trust in the identifiers after it, summed, over all its
    occurrences.  An identifier's trust is 1 for those that fit a pattern and else the best
    score of a word before it.  A word is scored once it stands before at least ``least``
    different identifiers whose trust reaches ``confidence``, in a corpus of any size.
    Words that reach ``confidence`` after the last round are returned."""
    graph = written(spans.where("before <> ''").groupBy("before", "value").agg(
        F.max("kind").alias("seed"), F.sum("copies").alias("n")), f"{folder}/graph")
    words = written(graph.groupBy("before").count().where(F.col("count") >= least).select("before"), f"{folder}/words")
    uses = written(_uses(docs, words), f"{folder}/uses")
    graph = graph.join(words, "before", "left_semi")
    seeds = graph.where("seed is not null").groupBy("value").agg(F.lit(1.0).alias("trust"), F.max("seed").alias("kind"))
    trusted = seeds
    for number in range(rounds):
        scores = (graph.join(trusted, "value").groupBy("before")
                  .agg(F.sum(F.col("trust") * F.col("n")).alias("sum"), F.count_if(F.col("trust") >= confidence).alias("support"),
                       F.mode("kind", True).alias("kind"))
                  .where(F.col("support") >= least).join(uses, "before")
                  .select("before", "kind", F.least(F.lit(1.0), F.col("sum") / F.col("uses")).alias("trust")))
        scores = written(scores, f"{folder}/scores-{number}")
        if number < rounds - 1:
            gained = graph.where("seed is null").join(scores, "before").groupBy("value").agg(
                F.max(F.struct("trust", "kind")).alias("best")).select("value", "best.*")
            trusted = written(seeds.unionByName(gained.join(seeds, "value", "left_anti")), f"{folder}/trusted-{number}")
    return scores.where(F.col("trust") >= confidence).select("before", "kind")


def _chosen(spans: DataFrame, contexts: DataFrame | None) -> DataFrame:
    """Spans that fit a pattern, and those after one of the contexts with its kind."""
    chosen = spans.where("kind is not null").withColumn("added", F.lit(False))
    if contexts is None:
        return chosen
    after = spans.where("kind is null").drop("kind").join(contexts, "before").withColumn("added", F.lit(True))
    return chosen.unionByName(after)


def _join_texts(texts: DataFrame, found: DataFrame) -> DataFrame:
    found = found.withColumnsRenamed({"doc_id": "found_id", "mark": "found_mark"})
    return texts.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("mark") == F.col("found_mark")), "left")


def find(docs: DataFrame, spans: DataFrame, contexts: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` spans for rows of id and text, in this order.

    ``spans`` are what ``locate`` found in the same rows.  ``base`` fit a pattern; ``added``
    follow one of the ``contexts`` from ``learn_contexts``, and are none without these.  Each
    holds kind, start and end (code points, end exclusive), in no set order.  Null texts
    count as empty, and repeated rows each get their spans."""
    span = F.struct("kind", "start", "end")
    found = _chosen(spans, contexts).groupBy("doc_id", "mark").agg(
        F.collect_list(F.when(~F.col("added"), span)).alias("base"), F.collect_list(F.when(F.col("added"), span)).alias("added"))
    none = F.array().cast(_SPAN)
    return _join_texts(_keyed(docs, *docs.columns[:2]).select("doc_id", "mark"), found).select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind in the order of KINDS, then by start."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _cut(points: Column, start: Column, size: Column) -> Column:
    """Part of a text given as four bytes per code point, which is reached without reading
    what stands before it.  The letter in front keeps a byte order mark from being dropped."""
    part = F.concat(F.lit(bytearray(b"\0\0\0x")), F.substring(points, 4 * start + 1, 4 * size))
    return F.substr(F.decode(part, "UTF-32"), F.lit(2))


def redact(docs: DataFrame, spans: DataFrame, contexts: DataFrame | None = None, ids: str = "doc_id",
           text: str = "text") -> DataFrame:
    """``docs`` with all personal data in one column replaced by ``[EMAIL]`` and so on.

    ``spans`` and ``contexts`` are those of ``find``.  Overlapping spans count as one, of the
    kind that begins first.  Other columns stay as they are; null stays null."""
    earlier = Window.partitionBy("doc_id", "mark").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    found = (_chosen(spans, contexts).withColumn("from", F.coalesce(F.max("end").over(earlier), F.lit(0)))
             .groupBy("doc_id", "mark").agg(F.max("end").alias("last"), F.sort_array(F.collect_list(
                 F.when(F.col("start") >= F.col("from"), F.struct("start", "from", "kind")))).alias("labels")))

    def covered(whole: Column) -> Column:
        parts = F.transform(whole["labels"], lambda s: F.concat(
            _cut(whole["points"], s["from"], s["start"] - s["from"]), F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.concat(F.array_join(parts, ""), _cut(whole["points"], whole["last"], F.length(whole["points"])))

    # As an element of an array, the text is converted once and not for every span.
    whole = F.array(F.struct(F.encode("text", "UTF-32").alias("points"), "labels", "last"))
    safe = F.when(F.col("last").isNotNull(), F.transform(whole, covered)[0]).otherwise(F.col("row")[text])
    rows = _join_texts(_keyed(docs, ids, text), found)
    return rows.select(*((safe if name == text else F.col("row")[name]).alias(name) for name in docs.columns))
