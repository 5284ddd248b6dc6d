"""Finding personal data in texts, by fixed forms and by the contexts they appear in.

E-mail addresses, IP addresses, card and phone numbers have a known form.  The words around
them form patterns; Spark scores patterns by the share of known identifiers among what they
surround, and other identifier-like tokens by the patterns around them, in turn.  Tokens
next to a trusted pattern are reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.session import fresh_path, materialize, write_and_read
from anomalab.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
CONTEXTUAL = "context"
ROUNDS = 2
#: A pattern is trusted from this many distinct identifiers and this share of known ones on.
FEWEST_SEEN = 5
LEAST_SHARE = 0.8

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit fails from every other, so no match starts inside one.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Tokens with a digit and six characters or more may identify someone.
_TOKEN = re.compile(r"(?<![^ \t-\r])(?=[^ \t-\r0-9]*+[0-9])[^ \t-\r]{6,}")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for found in _DOMAIN.finditer(text):
        start = at = found.start()
        while start == at and at > end:  # the address reaches back as far as its characters do
            at = max(end, at - 64)
            start = at + len(text[at:start].rstrip(_LOCAL))
        if start < found.start():
            end = found.end()
            yield start, end


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c not in " -"]
    return 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(_DOUBLED[d] for d in digits[-2::-2])) % 10 == 0


def _is_ip(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points) of all identifiers of known form."""
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if len(m[0]) >= 13 and _is_card(m[0])]
    phones = _PHONE.finditer(text) if "+" in text else ()
    return spans + [("phone", *m.span()) for m in phones if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def _context(text: str, start: int, end: int) -> tuple[str, str]:
    """The word before a span and the word after it, without their punctuation."""
    before, after = text[max(0, start - 40) : start].split(), text[end : end + 40].split()
    plain = lambda word: word.strip(".,;:!?()[]\"'|").lower()
    return plain(before[-1]) if before else "", plain(after[0]) if after else ""


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_MENTION = pa.struct(
    [("value", pa.string()), ("known", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()), ("patterns", pa.list_(pa.string()))]
)
_FOUND = "spans array<struct<kind: string, start: long, end: long>>, mentions array<struct<value: string, known: boolean, start: long, end: long, patterns: array<string>>>"


def _mentions(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """All known and possible identifiers with the patterns around them."""
    taken = sorted((start, end) for _, start, end in spans)
    rest, at = [], 0
    for found in _TOKEN.finditer(text):
        while at < len(taken) and taken[at][1] <= found.start():
            at += 1
        if at == len(taken) or taken[at][0] >= found.end():
            rest.append(found.span())
    out = []
    for known, (start, end) in [*((True, s) for s in taken), *((False, s) for s in rest)]:
        before, after = _context(text, start, end)
        out.append({"value": text[start:end], "known": known, "start": start, "end": end, "patterns": [f"{before} *", f"* {after}"]})
    return out


def _find(texts: pa.Array) -> pa.Array:
    spans, mentions = [], []
    for text in texts:
        text = text.as_py() or ""
        found = known_spans(text)
        spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
        mentions.append(_mentions(text, found))
    return pa.StructArray.from_arrays([pa.array(spans, pa.list_(_SPAN)), pa.array(mentions, pa.list_(_MENTION))], ["spans", "mentions"])


def trusted_values(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Values that a trusted pattern stands next to, from rows of ``value``, ``known`` and ``patterns``.

    Patterns and values form a graph.  A pattern's score is the mean belief in its distinct
    values, and only patterns with enough values and a high score are trusted.  A value that is
    not known is believed as much as its best trusted pattern; ordinary words around it elsewhere
    don't speak against it.
    """
    links = materialize(mentions.select("value", "known", F.explode("patterns").alias("pattern")).distinct())
    beliefs = links.groupBy("value").agg(F.max(F.col("known").cast("double")).alias("belief"))
    known = links.where("known").select("value").distinct()
    for _ in range(rounds):
        patterns = (
            links.join(beliefs, "value").groupBy("pattern").agg(F.avg("belief").alias("score"), F.count("*").alias("n"))
        )
        scores = patterns.where((F.col("n") >= FEWEST_SEEN) & (F.col("score") >= LEAST_SHARE)).select("pattern", "score")
        found = links.join(scores, "pattern", "left").groupBy("value").agg(
            F.max(F.col("known").cast("double")).alias("known"), F.max(F.coalesce("score", F.lit(0.0))).alias("_score")
        )
        beliefs = materialize(found.select("value", F.greatest("known", "_score").alias("belief")))
    return beliefs.where(F.col("belief") >= LEAST_SHARE).join(known, "value", "left_anti").select("value")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``spans``: an array of kind, start and end (code points, end
    exclusive) of everything found, known forms first, in the order of ``KINDS``.

    A null or empty text has none.  What only its context gives away has the kind
    ``context``.  The texts are read once; what they hold is written before it is scored.
    """
    own = [c for c in docs.columns if c not in (text, "spans")]
    keep = [F.col(c).alias(f"_{i}") for i, c in enumerate(own)]
    find = F.arrow_udf(_find, f"struct<{_FOUND}>")
    found = docs.select(*keep, find(F.col(text)).alias("found")).select(
        "*", F.col("found.spans").alias("spans"), F.col("found.mentions").alias("mentions")
    ).drop("found").withColumn("row", F.monotonically_increasing_id())
    found = write_and_read(found, fresh_path(docs.sparkSession, "identifiers"))
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    new = mentions.where("not known").join(trusted_values(mentions), "value")
    span = F.struct(F.lit(CONTEXTUAL).alias("kind"), "start", "end")
    added = new.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("_added"))
    spans = F.concat("spans", F.coalesce("_added", F.array().cast("array<struct<kind: string, start: long, end: long>>")))
    return found.join(added, "row", "left").select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(own)], spans.alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind and all spans of personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != CONTEXTUAL)
    return find_personal_data(docs).select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
