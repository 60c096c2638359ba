"""Personal data in texts: strict formats, and boosted trees over looser candidates.

E-mail addresses, IP addresses, payment cards and phone numbers in their strict formats are always spans. Generators
with a high recall propose further spans that may overlap: numbers run together, phone numbers without a country code,
spelled-out addresses. Boosted trees score them by their format and context. They learn from strict spans, from valid
candidates after words such as "phone", and from invalid ones or those after words such as "invoice". Each kind's
threshold is calibrated so that few of the latter reach it. Everything runs as SQL expressions on the row that holds
the text, so texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmart.llm.boosting import fit_trees

KINDS = ("email", "ip", "card", "phone")
MAIL = "A-Za-z0-9._%+-"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Possessive quantifiers and the look-behinds only save steps: where a match starts and ends stays the same.
STRICT = {
    "email": rf"(?:(?<![{MAIL}])|\G)[{MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}(?:@|\x20?[(\[]at[)\]]\x20?)[\w-]{1,63}(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[\w-]{1,63}){1,8}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.]*[0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{1,4}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+?[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
LINK = r"(?:\W{1,2}(?:no|nr|number|me|us|at|on|is)){0,2}\W{0,4}$"
PERSONAL_WORD = rf"(?i)\b(?:tel|phone|mobile|fax|call|card|visa|e?mail|contact|telefon|teléfono|téléphone){LINK}"
OTHER_WORD = rf"(?i)\b(?:order|invoice|isbn|item|part|serial|sku|ref|version){LINK}"
CONTEXT_CHARS = 24
FEATURES = 10
VALID, MARKED, USUAL, ATTACHED, PERSONAL, OTHER = 2, 3, 4, 7, 8, 9
MAX_FALSE_SHARE = 0.02

SPAN = "struct<start:int,kind:int,end:int>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))
    return F.length(_digits(match)).between(9, 15) if kind == "phone" else F.lit(True)


def _usual(kind: str, match: Column) -> Column:
    """Whether a valid candidate also looks as most of its kind do, without any context."""
    if kind == "email":
        return match.rlike(r"^[A-Za-z0-9].*[.)\]]\x20?[A-Za-z]{2,}$") & ~match.rlike(r"\.\.")
    if kind == "phone":
        return F.startswith(match, F.lit("+")) | _digits(match).rlike("^1?[2-9][0-9]{2}[2-9][0-9]{6}$")
    return F.length(_digits(match)).isin(15, 16) if kind == "card" else F.lit(True)


def _found(text: Column, pattern: str) -> Column:
    """All matches as an array of (start, end, match), in code points."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    kind = "array<struct<start:int,end:int,match:string>>"
    none = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        one = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    return F.aggregate(pairs, none, add, lambda done: done["found"])


def _where_possible(text: Column, kind: str, found: Column) -> Column:
    """Look for a kind only in texts that have the characters it needs."""
    needed = F.contains(text, F.lit("@")) | text.rlike(r"(?i)[(\[]at[)\]]") if kind == "email" else text.rlike("[0-9]")
    return F.when(needed, found).otherwise(F.array())


def _strict_spans(text: Column) -> Column:
    def of(number: int, kind: str) -> Column:
        valid = F.filter(_found(text, STRICT[kind]), lambda x: _valid(kind, x["match"]))
        spans = F.transform(valid, lambda x: F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end")))
        return _where_possible(text, kind, spans.cast(f"array<{SPAN}>"))

    return F.array_sort(F.concat(*[of(i, kind) for i, kind in enumerate(KINDS)]))


def _cell(text: Column, kind: str, found: Column) -> Column:
    """The candidate's yes-or-no features as the bits of one number."""
    match = found["match"]
    around = F.concat(F.substring(text, found["start"], F.when(found["start"] > 0, 1).otherwise(0)), F.lit(" "),
                      F.substring(text, found["end"] + 1, F.lit(1)))
    before = F.substring(text, F.greatest(found["start"] - CONTEXT_CHARS + 1, F.lit(1)), F.least(found["start"], F.lit(CONTEXT_CHARS)))
    bits = [
        F.lit(bool(KINDS.index(kind) & 1)), F.lit(bool(KINDS.index(kind) & 2)),
        _valid(kind, match), F.startswith(match, F.lit("+")) | F.contains(match, F.lit("@")), _usual(kind, match),
        F.contains(match, F.lit("(")) & F.lit(kind == "phone"), match.rlike(r"[0-9][\x20-][0-9]"), around.rlike(r"[\w=/-]"),
        before.rlike(PERSONAL_WORD), before.rlike(OTHER_WORD)]
    assert len(bits) == FEATURES
    return sum((bit.cast("int") * (1 << i) for i, bit in enumerate(bits)), F.lit(0))


def _candidates(text: Column) -> Column:
    def of(number: int, kind: str) -> Column:
        spans = F.transform(_found(text, LOOSE[kind]), lambda x: F.struct(
            x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end"), _cell(text, kind, x).alias("cell")))
        return _where_possible(text, kind, spans.cast("array<struct<start:int,kind:int,end:int,cell:int>>"))

    return F.concat(*[of(i, kind) for i, kind in enumerate(KINDS)])


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, the strict spans and the scored generators' candidates of every whole text; NULL counts as empty."""
    own = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), _strict_spans(own).alias("strict"), _candidates(own).alias("candidates"))


@dataclass
class SpanModel:
    """For each combination of features whether such a candidate is personal data."""

    accepted: list[bool]

    def added(self, strict: Column, candidates: Column) -> Column:
        """Accepted candidates that no strict span touches; of those that overlap, the first stays."""
        table = F.array(*[F.lit(x) for x in self.accepted])
        good = F.filter(candidates, lambda c: F.element_at(table, c["cell"] + 1) & ~F.exists(
            strict, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
        spans = F.array_sort(F.transform(good, lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end"))))
        return F.aggregate(spans, F.array().cast(f"array<{SPAN}>"), lambda done, s: F.when(
            F.try_element_at(done, F.lit(-1))["end"] > s["start"], done).otherwise(F.concat(done, F.array(s))))


def _lessons(cells: np.ndarray, strict: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive and all lessons of each feature combination, from its candidates that are strict spans or touch none.

    Positive lessons count once more without '+', '@' and the word before, so that candidates that lack these are judged
    by the rest. Free candidates that are valid and follow no telling word teach nothing. One lesson for each combination
    says what its format suggests; it decides where a corpus has no others.
    """
    valid, usual, attached, personal, other = (cells >> i & 1 == 1 for i in (VALID, USUAL, ATTACHED, PERSONAL, OTHER))
    positive = strict + free * (valid & personal & ~other)
    negative = free * (~valid | other)
    plain = cells & ~(1 << MARKED | 1 << PERSONAL | 1 << OTHER)
    positive = positive + np.bincount(plain, positive, len(cells)) + (valid & ~other & (personal | usual & ~attached))
    return positive, positive + negative + ~(valid & ~other & (personal | usual & ~attached))


def fit_span_model(found: DataFrame) -> SpanModel:
    """Boost trees on the counts of each feature combination.

    All documents count, and at most 2**FEATURES counts reach the driver. The threshold of each kind is the lowest at
    which at most MAX_FALSE_SHARE of the accepted lessons are negative.
    """
    each = found.where(F.size("candidates") > 0).select("strict", F.explode("candidates").alias("c"))
    same = F.exists("strict", lambda s: (s["start"] == F.col("c.start")) & (s["end"] == F.col("c.end")) & (s["kind"] == F.col("c.kind")))
    free = ~F.exists("strict", lambda s: (s["start"] < F.col("c.end")) & (F.col("c.start") < s["end"]))
    tally = each.select("c.cell", same.cast("long").alias("same"), free.cast("long").alias("free")).groupBy("cell").agg(
        F.sum("same").alias("same"), F.sum("free").alias("free")).toPandas()
    cells = np.arange(1 << FEATURES)
    strict, others = np.zeros(len(cells)), np.zeros(len(cells))
    seen = tally["cell"].to_numpy(np.int64)
    strict[seen], others[seen] = tally["same"], tally["free"]
    positive, total = _lessons(cells, strict, others)
    bits = (cells[:, None] >> np.arange(FEATURES)) & 1
    score = fit_trees(bits, positive, total).score(bits)
    accepted = np.zeros(len(cells), bool)
    for kind in range(len(KINDS)):
        own = np.flatnonzero((cells & 3) == kind)
        order = own[np.argsort(-score[own], kind="stable")]
        false = (total - positive)[order].cumsum() / total[order].cumsum()
        good = np.flatnonzero(false <= MAX_FALSE_SHARE)
        if len(good):
            accepted[own] = score[own] >= max(score[order[good[-1]]], 0.5)
    return SpanModel(accepted.tolist())


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All spans of each document, with counts and a digest of the strict ones.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans (kind:start:end, by start; code points, end
    exclusive). A NULL or empty text has none. Rows repeated in full are answered alike.
    """
    found = find_candidates(docs, doc_id, text).checkpoint()
    model = fit_span_model(found)

    def count(number: int) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == number)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"), _listed(
        F.array_sort(F.concat("strict", model.added(F.col("strict"), F.col("candidates"))))).alias("spans"))


def redact(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind in brackets. Spans that overlap are replaced together.

    The other columns, NULL texts and texts without personal data stay as they are.
    """
    model = fit_span_model(find_candidates(docs, doc_id, text).checkpoint())
    body, names = F.col(text), F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    strict = _strict_spans(body)
    spans = F.array_sort(F.concat(strict, model.added(strict, _candidates(body))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(done: Column, s: Column) -> Column:
        between = F.substring(body, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when((s["start"] >= done["at"]), F.element_at(names, s["kind"] + 1)).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], between, mark).alias("text"))

    clean = F.aggregate(spans, start, replace, lambda done: F.concat(done["text"], F.substring(body, done["at"] + 1, F.length(body))))
    return docs.withColumn(text, F.when(body.rlike("[0-9@]|(?i)[(\\[]at[)\\]]"), clean).otherwise(body))
