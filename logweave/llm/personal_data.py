"""Find personal data in texts, and the terms that give it away.

Addresses and numbers have a form: they are found by pattern and check digits. A
name or a code word has none, but the corpus tells what it reveals: a term that
occurs hardly anywhere but beside one person's address identifies that person even
where the address is left out.

1. Around every address or number, the terms nearby are counted with it, and every
   term's documents are counted over the whole corpus.
2. What a term reveals is the information that it gives about an address or number
   (their pointwise mutual information). It exceeds the threshold if at most
   `max_bits` of uncertainty are left, that is if the term's documents have that
   address or number beside it with a probability of at least 2 ** -max_bits.
3. Such terms are marked wherever they occur. A bitmap of fixed size rules out most
   words, and only the rest meets the table of revealing terms in a join.

Addresses and numbers are counted by 64-bit hashes, so no table between holds them.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logweave.session import checkpoint_root, stored

#: What is found by form, in this order, then the terms that reveal it.
KINDS = ("email", "ip", "card", "phone", "term")

# Possessive repeats keep these linear on texts of any length. An address starts where
# its run of characters starts, or right after the address before it.
LOCAL, DOMAIN = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
EMAIL_HERE = re.compile(rf"{LOCAL}++@{DOMAIN}++(?:\.{DOMAIN}++)++")
EMAIL = re.compile(rf"(?<!{LOCAL}){EMAIL_HERE.pattern}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGITS = re.compile(r"[^0-9]+")

TERM = re.compile(r"\w+")

#: Terms this near to an address or number are counted with it; so many on each side tell its contexts apart.
NEAR, CONTEXT = 10, 3

#: Bits of the bitmap of revealing terms, and of a piece of it.
BITMAP_BITS, PIECE_BITS = 23, 15

#: A task hands on its counts of terms when it holds so many.
WAITING_TERMS = 500_000

SPAN = "struct<kind:string,first:int,end:int>"


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[re.Match]:
    at = 0
    while found := EMAIL_HERE.match(text, at) or EMAIL.search(text, at):
        yield found
        at = found.end()


def patterned_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, IPv4 addresses, card numbers and phone numbers, as (kind, first, end) in code points."""
    found = [("email", *m.span()) for m in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := NO_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NO_DIGITS.sub("", m[0])) <= 15]
    return found


def _hashed(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _blanked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """`text` with white space in place of the spans."""
    pieces, at = [], 0
    for first, end in sorted(span[1:] for span in spans):
        pieces += [text[at:first], " " * (end - max(first, at))]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def _near_terms(text: str, spans: list[tuple[str, int, int]]) -> dict[tuple[int, str], int]:
    """For each (address or number, term beside it) the hash of the context in which they first meet."""
    met: dict[tuple[int, str], int] = {}
    terms = [(m.start(), m[0].lower()) for m in TERM.finditer(_blanked(text, spans))]
    for kind, first, end in spans:
        said = text[first:end].lower() if kind == "email" else NO_DIGITS.sub("." if kind == "ip" else "", text[first:end])
        at = bisect_left(terms, (first, ""))
        context = _hashed(*[term for _, term in terms[max(0, at - CONTEXT):at + CONTEXT]])
        for _, term in terms[max(0, at - NEAR):at + NEAR]:
            met.setdefault((_hashed(kind, said), term), context)
    return met


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents by term, and by term, address or number beside it, and context."""
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        keys = [key if isinstance(key, tuple) else (None, key, None) for key in counts]
        columns = zip(*keys) if keys else ((), (), ())
        kinds = (pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds), pa.array(counts.values(), pa.int64())],
                                          ["entity", "term", "context", "docs"])

    for batch in batches:
        for value in batch["text"]:
            text = value.as_py() or ""
            spans = patterned_spans(text)
            counts.update({term.lower() for term in set(TERM.findall(_blanked(text, spans) if spans else text))})
            if spans:
                counts.update((entity, term, context) for (entity, term), context in _near_terms(text, spans).items())
            if len(counts) > WAITING_TERMS:
                yield rows()
                counts.clear()
    yield rows()


def revealing_terms(docs: DataFrame, text_col: str = "text", max_bits: float = 1.0, min_contexts: int = 3) -> DataFrame:
    """Terms that reveal an address or number: entity (its hash), term, docs with both side by side, and bits left.

    A pair counts only if the two meet in at least `min_contexts` different
    surroundings, so that copies of one text do not prove anything.
    """
    checkpoint_root(docs.sparkSession)
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(
        _evidence, "entity bigint, term string, context bigint, docs bigint")
    evidence = stored(counted.groupBy("entity", "term", "context").agg(F.sum("docs").alias("docs")).groupBy("entity", "term")
                      .agg(F.sum("docs").alias("docs"), F.count("context").alias("contexts")), "term-evidence")
    totals = evidence.filter("entity is null").select("term", F.col("docs").alias("of"))
    return (evidence.filter((F.col("entity").isNotNull()) & (F.col("contexts") >= min_contexts)).join(totals, "term")
            .select("entity", "term", "docs", F.log2(F.col("of") / F.col("docs")).alias("bits_left"))
            .filter(F.col("bits_left") <= max_bits))


def _bitmap(terms: DataFrame) -> np.ndarray:
    """One bit for each value that a term's CRC-32 can have in its last bits: at most a megabyte."""
    place = F.crc32(F.col("term").cast("binary")) % (1 << BITMAP_BITS)
    pieces = (terms.select(place.alias("place")).groupBy(F.shiftright("place", PIECE_BITS).alias("piece"))
              .agg(F.bitmap_construct_agg(F.col("place") % (1 << PIECE_BITS)).alias("bits"))).collect()
    bitmap = np.zeros((1 << BITMAP_BITS - PIECE_BITS, 1 << PIECE_BITS), bool)
    for piece, bits in pieces:
        bitmap[piece] = np.unpackbits(np.frombuffer(bits, "u1"), bitorder="little")
    return np.packbits(bitmap.ravel(), bitorder="little")


def _scanner(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = sent.value
        known = bitmap.any()
        within = lambda place: bitmap[place >> 3] >> (place & 7) & 1
        is_near = lambda term: within(zlib.crc32(term.lower().encode("utf-8", "surrogatepass")) % (1 << BITMAP_BITS))
        for batch in batches:
            spans, terms = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                spans.append([dict(zip(("kind", "first", "end"), span)) for span in patterned_spans(text)])
                terms.append([])
                if known and (near := {t for t in set(TERM.findall(text)) if is_near(t)}):
                    free = _blanked(text, [tuple(span.values()) for span in spans[-1]])
                    terms[-1] = [{"term": m[0].lower(), "first": m.start(), "end": m.end()} for m in TERM.finditer(free) if m[0] in near]
            span = [("first", pa.int32()), ("end", pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), *span]))),
                 pa.array(terms, pa.list_(pa.struct([("term", pa.string()), *span])))], ["doc", "spans", "terms"])
    return run


def find_personal_data(docs: DataFrame, keep: list[str], text_col: str = "text", **settings) -> DataFrame:
    """The columns `keep` of every row, and `personal_data`: spans of kind, first and end, in code points, end exclusive.

    Spans are ordered by kind (see KINDS), then place. Spans of different kinds may
    overlap, but terms lie outside of all others. Settings are those of
    `revealing_terms`. Null and empty texts have no spans, repeated rows are returned
    as often as they occur, and an empty table gives an empty result.
    """
    terms = stored(revealing_terms(docs, text_col, **settings).select("term").distinct(), "revealing-terms")
    sent = docs.sparkSession.sparkContext.broadcast(_bitmap(terms))
    rows = docs.select(F.struct(*keep).alias("doc"), F.col(text_col).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    found = stored(rows.mapInArrow(_scanner(sent), f"doc {kind}, spans array<{SPAN}>, terms array<struct<term:string,first:int,end:int>>")
                   .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    revealing = (found.select("row", F.inline("terms")).join(terms, "term").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(F.lit("term").alias("kind"), "first", "end"))).alias("revealing")))
    return found.join(revealing, "row", "left").select(
        "doc.*", F.concat("spans", F.coalesce("revealing", F.array().cast(f"array<{SPAN}>"))).alias("personal_data"))


def written_spans(spans: Column) -> Column:
    """Spans as text: kind:first:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")


@F.pandas_udf(StringType())
def _generalised(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def put(text, found):
        pieces, at = [], 0
        for span in sorted(found if text else (), key=lambda s: (s["first"], -s["end"])):
            if span["first"] >= at:
                pieces += [text[at:span["first"]], f"[{span['kind'].upper()}]"]
            at = max(at, span["end"])
        return "".join([*pieces, text[at:]]) if text else text
    return pd.Series([put(*row) for row in zip(texts, spans)], dtype=object)


def generalise_personal_data(docs: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """`docs` with the name of its kind, such as [EMAIL], in place of each address, number and revealing term."""
    found = find_personal_data(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), keep=["row"], **settings)
    return found.select(*[_generalised(F.col("row")[c], F.col("personal_data")).alias(c) if c == text_col
                          else F.col("row")[c].alias(c) for c in docs.columns])
