"""Find personal data in texts, starting from formats that are certain.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their format.  They are the seeds of a bootstrap that finds identifiers of
other formats: each token that looks like an identifier is an instance, and
two words around it are a pattern ("please call _", "call _ now", "_ for
details").  Spark scores the graph between the two in rounds.  A pattern is
worth the mean score of its distinct instances, and an instance the best of
its patterns.  Seeds always count 1, numbers that a format refused 0, and
instances of which nothing is known yet a half.  A pattern must also hold for
seeds it was not drawn from: only those found with seeds of both halves of the
data count.  Instances of patterns with high confidence are personal data as
well.

Only found spans and candidate tokens are shuffled, never texts.

Defined results for odd rows: a null or empty text has no spans; repeated rows
get a result each; a null ``doc_id`` stays null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.joins import unused
from vitrine.llm.store import stored

KINDS = ("email", "ip", "card", "phone")
LEARNED = "id"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only start where no digit stands before; saying so keeps long numbers linear.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

# An identifier has a digit and eight characters or more.
DIGIT_ON = re.compile(r"[0-9]\S*")
REFUSED = r"^([0-9](-?[0-9]){13,18}|[0-9]+(\.[0-9]+){3})$"  # cards and IPs that broke a rule look like this
MIN_CHARACTERS = 8
EDGES = ".,;:!?\"'()[]{}<>"

SPAN = "struct<start:int,kind:string,end:int>"
CANDIDATE = "struct<start:int,end:int,value:string,patterns:array<string>,seed:boolean>"


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from their @ signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def certain_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of everything found by its format, in order."""
    found = [(a, "email", b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), "ip", m.end()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), "card", m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), "phone", m.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def words_beside(text: str, at: int, step: int) -> list[str]:
    """Up to two whole words before (``step`` -1) or after ``at``, the nearest first.

    A dash or another mark that stands alone is no word.
    """
    size = 64
    while True:
        near = text[max(0, at - size) : at] if step < 0 else text[at : at + size]
        words = [w for w in (w.strip(EDGES).lower() for w in near.split()[::step]) if any(map(str.isalnum, w))]
        # The last word found may be cut off.
        if len(words) > 2 or size >= len(text):
            return words[:2]
        size *= 8


def candidates(text: str, spans: list[tuple[int, str, int]]) -> list[dict]:
    """Tokens that look like identifiers, and the seeds, with the words beside them."""
    places, free = [(a, b, True) for a, _, b in spans], 0
    taken = iter([*spans, (len(text) + 1, "", 0)])
    span = next(taken)
    for m in DIGIT_ON.finditer(text):
        before = text[free : m.start()]
        start = m.start() - (len(before.rsplit(maxsplit=1)[-1]) if before and not before[-1].isspace() else 0)
        free, token = m.end(), text[start : m.end()]
        end = start + len(token.rstrip(EDGES))
        start = end - len(text[start:end].lstrip(EDGES))
        while span[2] <= start and span[0] <= len(text):
            span = next(taken)
        if end - start >= MIN_CHARACTERS and span[0] >= end:
            places.append((start, end, False))
    out = []
    for start, end, seed in places:
        left, right = words_beside(text, start, -1), words_beside(text, end, 1)
        patterns = [f"{left[1]} {left[0]} _"] if len(left) == 2 else []
        patterns += [f"{left[0]} _ {right[0]}"] if left and right else []
        patterns += [f"_ {right[0]} {right[1]}"] if len(right) == 2 else []
        out.append({"start": start, "end": end, "value": text[start:end], "patterns": patterns, "seed": seed})
    return out


def scan(docs: DataFrame) -> DataFrame:
    """(row, doc_id, version, spans, candidates) of every text; version is the text's hash."""
    schema = pa.schema([
        ("doc_id", pa.int64()),
        ("version", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))),
        ("candidates", pa.list_(pa.struct([
            ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()),
            ("patterns", pa.list_(pa.string())), ("seed", pa.bool_())]))),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, version, text in zip(*batch.columns):
                text = text.as_py() or ""
                spans = certain_spans(text)
                rows.append({
                    "doc_id": doc_id.as_py(),
                    "version": version.as_py(),
                    "spans": [dict(zip(("start", "kind", "end"), s)) for s in spans],
                    "candidates": candidates(text, spans),
                })
            yield pa.RecordBatch.from_pylist(rows, schema)

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("string"))
    found = texts.mapInArrow(run, f"doc_id long, version long, spans array<{SPAN}>, candidates array<{CANDIDATE}>")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")


def learn_instances(found: DataFrame, rounds: int, min_instances: int, min_confidence: float) -> DataFrame:
    """Values that confident patterns surround, seeds left out."""
    graph = stored(
        found.select(F.explode("candidates").alias("c"))
        .select("c.value", "c.seed", F.explode("c.patterns").alias("pattern"))
        .groupBy("value", "pattern")
        .agg(F.max("seed").alias("seed")),
        "pattern-graph",
    )
    refused = F.col("value").rlike(REFUSED)
    half = F.when(F.col("seed"), F.pmod(F.xxhash64("value"), F.lit(2)))
    scores = None
    for _ in range(rounds):
        scored = graph if scores is None else graph.join(scores, "value", "left")
        unknown = F.lit(0.5) if scores is None else F.coalesce("score", F.lit(0.5))
        score = F.when(F.col("seed"), 1.0).when(refused, 0.0).otherwise(unknown)
        patterns = (
            scored.groupBy("pattern")
            .agg(
                F.avg(score).alias("confidence"), F.count("*").alias("instances"),
                (F.min(half) < F.max(half)).alias("confirmed"),
            )
            .where((F.col("instances") >= min_instances) & (F.col("confidence") >= min_confidence) & F.col("confirmed"))
        )
        scores = stored(
            graph.where(~F.col("seed") & ~refused).join(patterns, "pattern").groupBy("value").agg(F.max("confidence").alias("score")),
            "instance-scores",
        )
    return scores.select("value")


def find_personal_data(
    docs: DataFrame, rounds: int = 3, min_instances: int = 5, min_confidence: float = 0.8
) -> DataFrame:
    """(doc_id, version, spans) of every row; spans are (start, kind, end) in code points.

    ``version`` is the hash of the text.  ``kind`` is one of ``KINDS``, or ``id`` for what the patterns found.  A
    pattern counts with ``min_instances`` distinct instances or more.
    """
    found = scan(docs)
    learned = (
        found.select("row", F.explode("candidates").alias("c"))
        .where(~F.col("c.seed"))
        .select("row", F.col("c.value").alias("value"), F.struct("c.start", F.lit(LEARNED).alias("kind"), "c.end").alias("span"))
        .join(learn_instances(found, rounds, min_instances, min_confidence), "value")
        .groupBy("row")
        .agg(F.collect_list("span").alias("learned"))
    )
    return found.select("row", "doc_id", "version", "spans").join(learned, "row", "left").select(
        "doc_id", "version", F.concat("spans", F.coalesce("learned", F.array().cast(f"array<{SPAN}>"))).alias("spans")
    )


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then in the order of ``KINDS``."""
    order = F.array(*map(F.lit, (*KINDS, LEARNED)))
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"),
            F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text"),
        ),
    )
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: s["text"]), ",")


def replace_spans(text: str, spans: list[dict]) -> str:
    """``text`` with a word in place of each span; of overlapping spans the first counts."""
    parts, free = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= free:
            parts += [text[free : span["start"]], f"[{span['kind'].upper()}]"]
        free = max(free, span["end"])
    return "".join([*parts, text[free:]])


def redact(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind.

    ``settings`` are those of ``find_personal_data``.  Rows that share a
    ``doc_id`` are told apart by their text.
    """

    @F.pandas_udf("string")
    def replaced(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else replace_spans(t, s) for t, s in zip(text, spans)], dtype=object)

    found = find_personal_data(docs, **settings).where(F.size("spans") > 0).dropDuplicates(["doc_id", "version"])
    source, found_spans = unused("found_in", docs), unused("found_spans", docs)
    found = found.select(F.struct("doc_id", "version").alias(source), F.col("spans").alias(found_spans))
    key = F.struct(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(docs["text"]).alias("version"))
    return docs.join(found, key == F.col(source), "left").select(
        *[replaced(docs["text"], found_spans).alias(c) if c == "text" else docs[c] for c in docs.columns]
    )
