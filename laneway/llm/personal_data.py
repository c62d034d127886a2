"""Personal data and credentials in texts: fixed patterns, widened by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. The field then labels every word
with a digit or an @. Neighbouring words are linked, and so are distant words that repeat the same characters or
digits, so that evidence for one mention (a telling word before it) carries over to the others. Loopy
message passing gives the label probabilities of all words of many documents at once.

The weights are fitted on a bounded random sample of such words for each label, given by the patterns and by
assignments of random strings to names such as ``password``, and then corrected for the labels' true shares. All
documents are then labelled; such assignments are credentials however rare they are.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway import tables
from laneway.llm import text
from laneway.llm.repeats import PIECE

KINDS = ("email", "ip", "card", "phone", "secret")

#: About the most words without a label that the weights are fitted on, and the most with one, shared by the kinds.
SAMPLE = 20_000

#: Least probability of a label for a span that no pattern found.
CERTAIN = 0.9

#: Score of a label that is known from an assignment.
_KNOWN = 30

_FEATURES = 512
_ANY = zlib.crc32(b"any") % _FEATURES
_ROUNDS = 10
_MARKS = np.isin(np.arange(256), [ord(c) for c in "0123456789@"])

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NAMES = re.compile(r"\b(?:token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key)\W*$", re.I)


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _octets(address: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in address.split("."))


def _emails(content: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long words without one cost nothing."""
    free, at = 0, content.find("@")
    while at >= 0:
        start = at
        while start > free and content[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(content, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = content.find("@", max(at + 1, free))


def pattern_spans(content: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) in characters, by kind and start."""
    found = [(0, a, b) for a, b in _emails(content)]
    found += [(1, *m.span()) for m in _IP.finditer(content) if _octets(m[0])]
    for m in _CARD.finditer(content):
        digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() <= 37 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(content) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def _features(word: str, before: str) -> list[int]:
    """Places of the features of a word; ``before`` is the text just in front of it."""
    core = word.strip("\"'`.,;:!?()[]{}<>*#$%&|")
    digits, letters = re.sub("[^0-9]", "", core[:64]), re.sub("[^A-Za-z]", "", core[:64])
    shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", "9", core[:32]))
    last = re.findall(r"\w+|[=:]", before.lower())[-2:]
    names = [
        "any", f"shape {shape[:12]}", f"length {min(len(core) // 4, 10)}", f"digits {min(len(digits) // 2, 10)}",
        f"mixed {len(core) >= 16 and min(len(digits), len(letters)) >= 3 and len(digits) + len(letters) == len(core[:64])}",
        f"card {16 <= len(digits) <= 19 and not letters and luhn(digits)}", f"octets {bool(_IP.fullmatch(core)) and _octets(core)}",
        *(f"before {w}" for w in last),
    ]
    return [zlib.crc32(n.encode()) % _FEATURES for n in names] + [_FEATURES] * (2 - len(last))


class _Marked:
    """The words with a digit or an @ of some texts, their pattern labels and the links between them."""

    def __init__(self, texts: text.Texts):
        words = text.words(texts)
        marks = np.concatenate([[0], np.cumsum(_MARKS[texts.data])])
        chosen = np.flatnonzero(marks[words.ends] > marks[words.starts])
        rows = text.rows_of(words.rows)[chosen]
        characters = np.concatenate([[0], np.cumsum(texts.data & 0xC0 != 0x80)])
        data = texts.data.tobytes()

        self.spans: dict[int, list[tuple[int, int, int]]] = {}
        self.rows, self.labels, self.features, self.bounds = rows, np.zeros(len(chosen), np.int64), [], []
        near, far, seen = [], [], {}
        for n, (row, word) in enumerate(zip(rows.tolist(), chosen.tolist())):
            first = int(texts.offsets[row])
            if row not in self.spans:
                content = data[first: int(texts.offsets[row + 1])].decode()
                self.spans[row], seen = pattern_spans(content), {}
                kinds = np.zeros(len(content) + 1, np.int8)
                for kind, a, b in self.spans[row]:
                    kinds[a:b] = kind + 1
            start, end = int(words.starts[word]), int(words.ends[word])
            a, b = int(characters[start] - characters[first]), int(characters[end] - characters[first])
            token, before = content[a:b], content[max(0, a - 40): a]
            self.features.append(_features(token, before))
            label = int(kinds[a:b].max())
            core = re.sub(r"^\W+|\W+$", "", token)
            if not label and len(core) >= 16 and re.search("[0-9]", core) and re.search("[A-Za-z]", core) and _NAMES.search(before):
                label = 5
            self.labels[n] = label
            begin = a + token.index(core) if core else a
            self.bounds.append((begin, begin + len(core), bool(kinds[a:b].any())))
            if n and rows[n - 1] == row and chosen[n - 1] == word - 1:
                near.append((n - 1, n))
            for key in {core.lower(), re.sub("[^0-9]", "", core)} if len(core) > 5 else ():
                if len(key) > 5:
                    if key in seen:
                        far.append((seen[key], n))
                    seen[key] = n
        for i, j in [*far, *reversed(far)]:  # other mentions of a credential are credentials, whatever stands before them
            if {self.labels[i], self.labels[j]} == {0, 5}:
                self.labels[[i, j]] = 5
        self.near, self.far = (np.array(sorted(set(x)), np.int64).reshape(-1, 2) for x in (near, far))


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marked words for fitting, with the labels of the linked words before them (-1: none)."""
    for batch in batches:
        for texts in text.slices(batch.column(0), PIECE):
            marked = _Marked(texts)
            n = len(marked.labels)
            linked = np.full((2, n), -1)
            for kind, links in enumerate((marked.near, marked.far)):
                linked[kind, links[:, 1]] = marked.labels[links[:, 0]]
            order = [zlib.crc32(repr(x).encode()) for x in zip(marked.features, marked.bounds, marked.rows.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(order, pa.int64()), pa.array(marked.labels), pa.array(linked[0]), pa.array(linked[1]),
                pa.array(marked.features, pa.list_(pa.int32()))], ["place", "label", "near", "far", "features"])


def fit_field(docs: DataFrame, sample: int = SAMPLE, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights of each feature and label, and of each pair of labels for neighbouring and for repeated words."""
    words, count = docs.select("text").mapInArrow(_sample, "place long, label long, near long, far long, features array<int>"), len(KINDS) + 1
    totals, drawn = np.zeros(count), F.lit(False)
    for r in words.groupBy("label").count().collect():
        totals[r.label] = r["count"]
        most = sample if r.label == 0 else sample // len(KINDS)
        drawn |= (F.col("label") == r.label) & (F.col("place") < int(2**32 * min(1, most / r["count"])))
    chosen = words.where(drawn).toPandas()
    labels = chosen.label.to_numpy(np.int64)
    weights = np.zeros((_FEATURES + 1, count), np.float32)
    pairs = np.zeros((2, count, count))
    if not len(chosen):
        weights[:, 0] = 1.0
        return weights, pairs
    shares = np.bincount(labels, minlength=count) / len(labels)
    stands_for = np.where(shares > 0, totals / totals.sum() / np.maximum(shares, 1e-12), 1)
    alike, numbers = np.unique([[label, *places] for label, places in zip(labels.tolist(), chosen.features)], axis=0, return_counts=True)
    x = np.zeros((len(alike), _FEATURES + 1), np.float32)
    np.put_along_axis(x, alike[:, 1:], 1, axis=1)
    x[:, _FEATURES] = 0
    truth, share = np.eye(count, dtype=np.float32)[alike[:, 0]], (numbers / numbers.sum())[:, None].astype(np.float32)
    speed = np.zeros_like(weights)
    for _ in range(steps):
        scores = x @ weights
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        speed = 0.9 * speed + x.T @ (share * (truth - scores / scores.sum(axis=1, keepdims=True))) - 1e-5 * weights
        weights += speed
    weights[_ANY] += np.log(stands_for)  # every word has this feature
    for kind, column in enumerate(("near", "far")):
        other = chosen[column].to_numpy(np.int64)
        joint = np.full((count, count), 0.1) + 0.9 * np.eye(count)  # prefer equal labels where examples are few
        np.add.at(joint, (other[other >= 0], labels[other >= 0]), stands_for[labels[other >= 0]])
        joint /= joint.sum()
        pairs[kind] = np.log(joint / (joint.sum(axis=1, keepdims=True) * joint.sum(axis=0)))
    return weights, np.clip(pairs, -3, 3)


def _normal(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=-1, keepdims=True))


def label_probabilities(alone: np.ndarray, links: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Loopy belief propagation: the probability of each label from scores of the nodes and of each link's label pairs."""
    i, j = links.T
    to_i = to_j = np.zeros((len(links), alone.shape[1]))
    for _ in range(_ROUNDS if len(links) else 0):
        belief = alone.copy()
        np.add.at(belief, i, to_i)
        np.add.at(belief, j, to_j)
        from_i, from_j = _normal(belief[i] - to_i), _normal(belief[j] - to_j)
        to_j = (to_j + _normal(np.log(np.einsum("na,nab->nb", np.exp(from_i), np.exp(pairs))))) / 2
        to_i = (to_i + _normal(np.log(np.einsum("nb,nab->na", np.exp(from_j), np.exp(pairs))))) / 2
    belief = alone.copy()
    np.add.at(belief, i, to_i)
    np.add.at(belief, j, to_j)
    return np.exp(_normal(belief))


def _spans(texts: text.Texts, weights: np.ndarray, pairs: np.ndarray) -> list[list[tuple[str, int, int, bool]]]:
    """The spans of each text: kind, start, end, and whether a pattern found it."""
    marked = _Marked(texts)
    found: list[list] = [[] for _ in range(len(texts))]
    for row, spans in marked.spans.items():
        found[row] = [(*span, True) for span in spans]
    if len(marked.labels):
        alone = weights[np.array(marked.features)].sum(axis=1)
        alone[marked.labels == 5] = _KNOWN * np.eye(len(KINDS) + 1)[5]
        links = np.concatenate([marked.near, marked.far])
        kinds = np.repeat([0, 1], [len(marked.near), len(marked.far)])
        chance = label_probabilities(alone, links, pairs[kinds])
        for n in np.flatnonzero((chance[:, 1:] >= CERTAIN).any(axis=1)).tolist():
            start, end, known = marked.bounds[n]
            if not known and end > start:
                found[marked.rows[n]].append((int(chance[n].argmax()) - 1, start, end, False))
    return [[(KINDS[kind], *rest) for kind, *rest in sorted(spans)] for spans in found]


def _find(batches: Iterator[pa.RecordBatch], weights: np.ndarray, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))
    for batch in batches:
        for texts in text.slices(batch.column(1), PIECE):
            spans = [[dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in row] for row in _spans(texts, weights, pairs)]
            yield pa.RecordBatch.from_arrays([batch.column(0)[texts.first_row: texts.first_row + len(texts)], pa.array(spans, kind)], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The spans of personal data in each document.

    ``docs`` has a long doc_id and a text; other columns are ignored. Returns one row per document, repeated rows
    included: doc_id, spans (kind, start, end in characters, by_pattern), ordered by kind as in ``KINDS``, then by
    start. Spans of different kinds may overlap. A null text counts as empty; a null doc_id is kept.
    """
    weights, pairs = fit_field(docs)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_find, weights=weights, pairs=pairs), "doc_id long, spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")


def _mask(batches: Iterator[pa.RecordBatch], weights: np.ndarray, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.schema.get_field_index("text")
        masked = batch.column(column).to_pylist()
        for texts in text.slices(batch.column(column), PIECE):
            for row, spans in enumerate(_spans(texts, weights, pairs), texts.first_row):
                if spans:
                    content, parts, at = masked[row], [], 0
                    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
                        if start >= at:
                            parts += [content[at:start], f"[{kind.upper()}]"]
                        at = max(at, end)
                    masked[row] = "".join(parts) + content[at:]
        yield batch.set_column(column, batch.schema.field(column), pa.array(masked, batch.schema.field(column).type))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with each span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``."""
    weights, pairs = fit_field(docs)
    return docs.mapInArrow(partial(_mask, weights=weights, pairs=pairs), docs.schema)


def _number(spans: F.Column, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def _written(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(tables.load(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s.by_pattern)
    counts = [_number(base, kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
