"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

The patterns' matches always count. Looser patterns add candidates, such as one of two card numbers
that stand side by side. Labelers (shape, checks and ranges, gazetteers, context) each vote for or against a
candidate or abstain. Expectation-maximisation estimates from the votes in the whole corpus how reliable each
labeler is for each kind of data; a classifier of span features, trained on the resulting probabilities, decides.
A candidate that fails its kind's check, such as a card number with a wrong last digit, is never accepted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from paysentry.llm.text import Texts, with_text_columns
from paysentry.session import checkpoint_root
from paysentry.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
LABELERS = 4
FOR, AGAINST, ABSTAIN = 1, 0, 2

_LOCAL_PART = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_PATTERNS = {
    IP: re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CARD: re.compile(rb"[0-9](?:[\x20-]?[0-9])+"),
    PHONE: re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]"),
}
_CANDIDATES = {
    EMAIL: re.compile(rb"[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)+"),
    IP: re.compile(rb"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}(?!\.?[0-9])"),
    CARD: re.compile(rb"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:([ -])[0-9]{4})(?:\1[0-9]{4}){2}|3[0-9]{3}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])"),
    PHONE: re.compile(rb"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){1,3}(?!\.?[0-9])"),
}
_REGULAR = {  # the usual way to write one
    EMAIL: re.compile(rb"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    IP: re.compile(rb"(?:0|[1-9][0-9]{0,2})(?:\.(?:0|[1-9][0-9]{0,2})){3}"),
    CARD: re.compile(rb"[0-9]{15,16}|[0-9]{4}([ -])[0-9]{4}(?:\1[0-9]{4}){2}"),
    PHONE: re.compile(rb"\+[0-9]{1,3} ?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ -][0-9]{2,4}){2,3}|\+[0-9]{10,14}"),
}
#: First digits of the large card networks, common top-level domains, and digits that begin a calling code.
_CARD_NETWORKS = (b"2", b"34", b"35", b"36", b"37", b"4", b"5", b"6")
_TOP_LEVEL = frozenset(b"com org net edu gov info io co de fr es uk us it nl eu ch at in jp cn br ru pl se ca au".split())
_CONTEXT = {
    EMAIL: re.compile(rb"mail|contact|write|@", re.I), IP: re.compile(rb"\bip\b|address|host|server|login", re.I),
    CARD: re.compile(rb"card|visa|credit|payment|pay ", re.I), PHONE: re.compile(rb"phone|call|tel|mobile|fax|contact", re.I),
}
_IDENTIFIER = re.compile(rb"(?:id|no|key|token|hash|version|isbn|order)\W{0,4}\Z|[=#/_\"'A-Za-z]\Z", re.I)

SPAN_TYPE = ArrayType(StructType([StructField("kind", IntegerType()), StructField("start", LongType()), StructField("end", LongType()),
                                  StructField("base", BooleanType()), StructField("code", IntegerType())]))


def _luhn(digits: bytes) -> bool:
    values = [b - 48 for b in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(span: bytes) -> bytes:
    return re.sub(rb"[^0-9]", b"", span)


def _valid(kind: int, span: bytes) -> bool:
    """The checks that a match of the fixed patterns must pass."""
    if kind == IP:
        return all(len(part.lstrip(b"0")) <= 3 and int(part.lstrip(b"0") or b"0") <= 255 for part in span.split(b"."))
    digits = _digits(span)
    return kind == EMAIL or (13 <= len(digits) <= 19 and _luhn(digits) if kind == CARD else 9 <= len(digits) <= 15)


def _emails(data: bytes) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and domain; found from the @, so that long runs of letters cost nothing."""
    free = 0
    at = data.find(b"@")
    while at >= 0:
        start = at
        while start > free and data[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(data, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = data.find(b"@", max(at + 1, free))


def _code(data: bytes, kind: int, start: int, end: int, base: bool) -> int:
    """The labelers' votes on a span and the features that the classifier sees, packed into one number.

    The shape says nothing about a candidate, as the pattern that found it asks for that shape.
    """
    span, before, after = data[start:end], data[max(0, start - 24):start].rpartition(b"\n")[2], data[end:end + 1]
    digits = _digits(span)
    valid = _valid(kind, span)
    if kind == EMAIL:
        top = span.replace(b")", b".").replace(b"]", b".").rpartition(b".")[2].strip().lower()
        known, valid = top in _TOP_LEVEL, base or top.isalpha()
    elif kind == CARD:
        known = digits.startswith(_CARD_NETWORKS)
    else:
        known = digits[:1] != b"0" and (kind == PHONE or not span.startswith((b"255.", b"127.")))
    identifier = bool(_IDENTIFIER.search(before)) or after.isalnum() or after in (b'"', b"_")
    regular = bool(_REGULAR[kind].fullmatch(span))
    votes = (FOR if regular and base else ABSTAIN, FOR if valid else AGAINST, FOR if known else AGAINST,
             AGAINST if identifier else FOR if _CONTEXT[kind].search(before) else ABSTAIN)
    packed = 0
    for vote in votes:
        packed = packed * 3 + vote
    features = (regular, votes[1] == FOR, known, identifier, before[-1:].isspace() or not before, after.isspace() or not after, len(digits) == len(span))
    return (packed << len(features) | sum(f << i for i, f in enumerate(features))) * len(KINDS) + kind


FEATURES = 7


def _overlaps(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    return any(s < end and start < e for s, e in spans)


def scan(texts: Texts) -> list[list[tuple[int, int, int, bool, int]]]:
    """For each text its pattern matches and candidates: kind, start, end (bytes), whether a match, and code."""
    raw = texts.data.tobytes()
    bounds = texts.offsets.tolist()
    data = b"\n".join([raw[a:b] for a, b in zip(bounds, bounds[1:])])  # no pattern matches a line end
    begins = texts.offsets[:-1] + np.arange(len(texts))
    found: list[tuple[int, int, int, bool]] = []
    for kind in range(len(KINDS)):
        matches = _emails(data) if kind == EMAIL else (m.span() for m in _PATTERNS[kind].finditer(data))
        base = [(s, e) for s, e in matches if (kind != CARD or e - s >= 13) and _valid(kind, data[s:e])]
        found += [(kind, s, e, True) for s, e in base]
        starts = np.array([s for s, _ in base] or [-1])
        taken = 0
        for m in _CANDIDATES[kind].finditer(data) if kind != EMAIL or b"at)" in data or b"at]" in data else ():
            near = int(np.searchsorted(starts, m.end()))
            if m.start() >= taken and not _overlaps(base[max(0, near - 1):near], *m.span()):
                found.append((kind, *m.span(), False))
                taken = m.end()
    out: list[list] = [[] for _ in range(len(texts))]
    owner = np.searchsorted(begins, [s for _, s, _, _ in found], "right") - 1
    for i, (kind, start, end, base) in zip(owner.tolist(), found):
        out[i].append((kind, start - int(begins[i]), end - int(begins[i]), base, _code(data, kind, start, end, base)))
    for spans in out:
        spans.sort()
    return out


def _span_column(texts: Texts, found: list[list[tuple]]) -> pa.Array:
    """The spans as an array column with places in characters."""
    place = texts.code_points()
    rows = [(k, int(place[o + s] - place[o]), int(place[o + e] - place[o]), b, c)
            for o, spans in zip(texts.offsets.tolist(), found) for k, s, e, b, c in spans]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.int32()]
    structs = pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 5, types)], ["kind", "start", "end", "base", "code"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), structs)


def with_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``found``: each text's pattern matches and candidates with their votes. Null texts have none."""
    def compute(column: pa.Array) -> list[pa.Array]:
        texts = Texts(column)
        return [_span_column(texts, scan(texts))]

    return with_text_columns(docs, [StructField("found", SPAN_TYPE)], compute, text, keep)


@dataclass(frozen=True)
class SpanModel:
    """Codes of the candidates that count as personal data, and the estimated reliability of each kind's labelers."""

    accepted: frozenset[int]
    reliability: np.ndarray


def fit_spans(found: DataFrame, rounds: int = 50, least: float = 0.5) -> SpanModel:
    """Estimate the labelers' reliabilities from all spans in ``found`` and train the classifier on the result.

    Only the number of spans with each code leaves the cluster; there are fewer codes than 2**16.
    """
    codes = found.select(F.explode("found.code").alias("code")).groupBy("code").count().collect()
    if not codes:
        return SpanModel(frozenset(), np.full((len(KINDS), LABELERS), 0.5))
    code, count = np.array([r["code"] for r in codes]), np.array([r["count"] for r in codes], float)
    kind, packed = code % len(KINDS), code // len(KINDS)
    votes = np.stack([(packed >> FEATURES) // 3 ** (LABELERS - 1 - i) % 3 for i in range(LABELERS)], axis=1)
    said = votes != ABSTAIN
    true = (votes == FOR).sum(1) / np.maximum(said.sum(1), 1)  # at first, the majority decides
    of_kind = np.eye(len(KINDS))[kind].T  # a row for each kind, with ones at its codes
    for _ in range(rounds):
        weight = count[:, None] * said
        right = np.where(votes == FOR, true[:, None], 1 - true[:, None])
        # Eight of ten imagined votes are right, which keeps the meaning of for and against.
        reliability = np.clip((of_kind @ (weight * right) + 8) / (of_kind @ weight + 10), 0.05, 0.99)
        prior = np.clip((of_kind @ (count * true) + 1) / (of_kind @ count + 2), 0.05, 0.95)[kind]
        odds = np.log(reliability / (1 - reliability))[kind]
        logit = np.log(prior / (1 - prior)) + (np.where(votes == FOR, odds, -odds) * said).sum(1)
        true = 1 / (1 + np.exp(-logit))

    features = np.hstack([np.eye(len(KINDS))[kind], (packed[:, None] >> np.arange(FEATURES)) & 1])
    weights = np.zeros(features.shape[1])
    scale = count / count.sum()
    for _ in range(30):  # Newton steps of ridge logistic regression on the estimated probabilities
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (scale * (true - p)) - 1e-4 * weights
        weights += np.linalg.solve((features * (scale * p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(len(weights)), gradient)
    accepted = (features @ weights >= np.log(least / (1 - least))) & (votes[:, 1] == FOR)
    return SpanModel(frozenset(code[accepted].tolist()), reliability)


def personal_spans(model: SpanModel, found: str = "found") -> Column:
    """The spans that count: every pattern match, and the accepted candidates; by kind, then start."""
    accepted = [F.lit(c) for c in sorted(model.accepted)]
    return F.filter(found, lambda s: s["base"] | (s["code"].isin(*accepted) if accepted else F.lit(False)))


def redact_personal_data(docs: DataFrame, text: str = "text", mask: Callable[[str], str] = "[{}]".format) -> DataFrame:
    """Replace personal data in ``text`` by ``mask`` of its kind. Other columns, and null texts, stay.

    Spans of different kinds that overlap are replaced together, under the first one's kind.
    """
    model = fit_spans(with_spans(docs, text, keep=[]))

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = Texts(column)
        raw, out = texts.data.tobytes(), []
        for a, b, spans, whole in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), scan(texts), column.is_valid().to_pylist()):
            parts, done, last = [], 0, 0
            for start, end, kind in sorted((s, e, k) for k, s, e, base, code in spans if base or code in model.accepted):
                if start >= done:
                    parts += [raw[a + last:a + start], mask(KINDS[kind]).encode()]
                    last = end
                done = last = max(last, end)
            out.append(b"".join([*parts, raw[a + last:b]]).decode() if whole else None)
        return [pa.array(out, pa.string())]

    return with_text_columns(docs, [StructField(text, StringType())], compute, text).select(*docs.columns)


def document_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and all spans found."""
    checkpoint_root(spark)
    found = with_spans(spark.read.parquet(table_path(data_dir, "documents")), keep=["doc_id"]).checkpoint()
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("found", lambda s: s["base"])
    of_kind = F.transform(base, lambda s: s["kind"])
    number = [(F.size(of_kind) - F.size(F.array_remove(of_kind, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *number, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(personal_spans(fit_spans(found))).alias("spans"))
