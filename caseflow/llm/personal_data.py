"""Find personal data with patterns and a skip-chain conditional random field.

Patterns find e-mail and network addresses, card and phone numbers where they
stand in full.  The same number often turns up again in a form that no pattern
accepts: without its prefix, or run together with the number beside it.  A
conditional random field over the number-like tokens of a document labels those
too.  It links neighbours, and skips from each token to the next one with the
same characters, however distant, so that one clear mention decides the others.
Loopy belief propagation passes these messages.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.learning import decide, fit_logistic
from caseflow.llm.storage import read_corpus, stored
from caseflow.session import ship_package

KINDS = ("email", "ip", "card", "phone")
SHAPES = 200
KIND_SHAPES = 40
SURE = 0.9
SWEEPS = 10

# Characters of the documents that are worked through together.
PART_CHARS = 1 << 20

Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
# a digit before the start would have started the match itself
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){15,}+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
_RUN = re.compile(r"[0-9]+|[^\W\d_]+")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[Span]:
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((start, domain.end()))
            last = domain.end()
        at = text.find("@", max(at + 1, last))
    return out


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Leftmost, non-overlapping matches of each kind that pass its check."""
    found: dict[str, list[Span]] = {"email": _emails(text)}
    found["ip"] = [m.span() for m in _IP.finditer(text) if all(len(p) <= 3 and int(p) <= 255 for p in (g.lstrip("0") or "0" for g in m.groups()))]
    found["card"] = []
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and passes_luhn(digits):
            found["card"].append(m.span())
    found["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15] if "+" in text else []
    return found


@dataclass
class Tokens:
    """Number-like tokens of several documents, in order.

    ``shape`` writes runs of digits as their length and of letters as one sign;
    ``facts`` say whether a token passes the checks of cards and of addresses;
    tokens with the same ``key`` are taken for mentions of one thing.
    """

    doc: list[int]
    span: list[Span]
    shape: list[str]
    key: list[str]
    facts: list[tuple[float, float]]
    label: list[int]

    def links(self) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
        """Pairs of neighbours, and of tokens with the next one of the same key."""
        near, skip, last = [], [], {}
        for k, (doc, key) in enumerate(zip(self.doc, self.key, strict=True)):
            if k and self.doc[k - 1] == doc:
                near.append((k - 1, k))
            if (doc, key) in last:
                skip.append((last[doc, key], k))
            last[doc, key] = k
        return near, skip


def find_tokens(texts: list[tuple[str, dict[str, list[Span]]]]) -> Tokens:
    """Tokens with an '@' or four digits, labelled by the pattern that covers them (0: none)."""
    out = Tokens([], [], [], [], [], [])
    for doc, (text, found) in enumerate(texts):
        covers = {k: iter(found[kind]) for k, kind in enumerate(KINDS, 1)}
        current = {k: next(spans, None) for k, spans in covers.items()}
        for m in _TOKEN.finditer(text):
            core = m[0].strip(".,;:!?\"'()[]<>*&%$#|")
            digits = "".join(c for c in core if "0" <= c <= "9")
            if not core or ("@" not in core and len(digits) < 4):
                continue
            start = m.start() + m[0].index(core)
            end, label = start + len(core), 0
            for k in current:
                while current[k] and current[k][1] <= start:
                    current[k] = next(covers[k], None)
                if current[k] and current[k][0] < end:
                    label = label or k
            parts = core.split(".")
            out.doc.append(doc)
            out.span.append((start, end))
            out.shape.append(_RUN.sub(lambda r: f"9{min(len(r[0]), 20)}" if r[0][0] in "0123456789" else "a", core[:80]))
            out.facts.append((float(16 <= len(digits) == len(core) <= 19 and passes_luhn(digits)), float(len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts))))
            out.label.append(label)
            out.key.append(digits if len(digits) >= 7 else core)
    return out


@dataclass(frozen=True)
class Field:
    """Potentials: a weight vector per label over shapes and facts, and two label-pair tables."""

    shapes: dict[str, int]
    own: np.ndarray
    near: np.ndarray
    skip: np.ndarray

    def features(self, tokens: Tokens) -> np.ndarray:
        x = np.zeros((len(tokens.doc), len(self.shapes) + 2))
        for k, shape in enumerate(tokens.shape):
            if shape in self.shapes:
                x[k, self.shapes[shape]] = 1
        if len(x):
            x[:, -2:] = tokens.facts
        return x

    def beliefs(self, tokens: Tokens, sweeps: int = SWEEPS) -> np.ndarray:
        """Label probabilities of each token by loopy belief propagation."""
        # each token has the weight of its own shape, if any, so no table of all shapes is needed
        shape = np.array([self.shapes.get(s, -1) for s in tokens.shape], int)
        facts = np.array(tokens.facts, np.float32).reshape(-1, 2)
        own = np.zeros((len(shape), len(self.own) + 1), np.float32)
        for k, w in enumerate(self.own, 1):
            own[:, k] = np.where(shape >= 0, w[shape], 0.0) + facts @ w[-3:-1] + w[-1]
        # where a pattern has matched, the label is settled
        label = np.array(tokens.label, int)
        own[label > 0] = -30.0
        own[label > 0, label[label > 0]] = 0.0
        # every token has at most one link of each kind on either side; a group and the one after it are two directions
        groups = []
        for links, table in zip(tokens.links(), (self.near, self.skip), strict=True):
            a, b = np.array(links, int).reshape(-1, 2).T
            table = np.exp(table).astype(np.float32)
            groups += [(a, b, table), (b, a, table.T)]
        messages = [np.zeros((len(a), own.shape[1]), np.float32) for a, _, _ in groups]
        total = own
        for _ in range(sweeps if any(map(len, messages)) else 0):
            fresh = []
            for k, (source, _, table) in enumerate(groups):
                ready = total[source] - messages[k ^ 1]
                sent = np.log(np.exp(ready - ready.max(axis=1, keepdims=True)) @ table)
                fresh.append((messages[k] + sent - sent.max(axis=1, keepdims=True)) / 2)
            messages, total = fresh, own.copy()
            for (_, target, _), message in zip(groups, messages, strict=True):
                total[target] += message
        return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True)) if len(total) else total


def fit_field(tokens: Tokens, times: np.ndarray, links: np.ndarray) -> Field:
    """Train each potential by itself (piecewise), taking the patterns' labels as given.

    ``times`` says how often each token was seen, ``links`` how often each pair
    of labels was, for neighbours and for tokens with the same key.
    """
    labels = np.array(tokens.label, int)
    shapes = {s: k for k, s in enumerate(sorted({s for s in tokens.shape if s is not None}))}
    size = len(KINDS) + 1
    blank = Field(shapes, np.zeros((len(KINDS), len(shapes) + 3)), np.zeros((size, size)), np.zeros((size, size)))
    x = blank.features(tokens)
    own = np.stack([fit_logistic(x, (labels == k).astype(float), steps=60, times=times) if (labels == k).any() else np.append(np.zeros(x.shape[1]), -8.0) for k in range(1, size)])
    share = (np.bincount(labels, times, minlength=size) + 1) / (times.sum() + size)
    tables = []
    for seen in links:
        # how much more often two labels meet than chance would have it
        pairs = np.outer(share, share) * 20 + seen + seen.T
        tables.append(np.clip(np.log(pairs / pairs.sum() / np.outer(share, share)), -4, 4))
    return Field(shapes, own, *tables)


def train_field(docs: DataFrame) -> Field:
    """Learn from the number-like tokens of all documents, so that no kind is too rare.

    Executors count tokens by shape, facts and label, and links by their labels.
    The most frequent shapes of all tokens and of each kind are told apart.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in (p for batch in batches for p in _parts(batch.column("text"))):
            t = find_tokens([(x, pattern_spans(x)) for x in part])
            seen = Counter((0, shape, *facts, label, 0) for shape, facts, label in zip(t.shape, t.facts, t.label, strict=True))
            for k, links in enumerate(t.links(), 1):
                seen.update((k, None, 0.0, 0.0, t.label[a], t.label[b]) for a, b in links)
            columns = list(zip(*((*row, n) for row, n in seen.items()), strict=True)) or [()] * 7
            kinds = [pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["link", "shape", "luhn", "ip", "label", "other", "n"])

    def total(df: DataFrame, *by: str) -> DataFrame:
        return df.groupBy(*by).agg(F.sum("n").alias("n"))

    group = ["link", "shape", "luhn", "ip", "label", "other"]
    counts = stored(total(docs.select("text").mapInArrow(run, "link int, shape string, luhn double, ip double, label int, other int, n long"), *group), "number-shapes")
    tokens = counts.where("link = 0")
    ranked = [total(tokens, "shape").orderBy(F.desc("n"), "shape").limit(SHAPES)]
    ranked += [total(tokens.where(F.col("label") == k), "shape").orderBy(F.desc("n"), "shape").limit(KIND_SHAPES) for k in range(1, len(KINDS) + 1)]
    common = list({r.shape for top in ranked for r in top.collect()})
    rows = total(counts.withColumn("shape", F.when(F.col("shape").isin(common), F.col("shape"))), *group).orderBy(*group).collect()
    links = np.zeros((2, len(KINDS) + 1, len(KINDS) + 1))
    for r in rows:
        if r.link:
            links[r.link - 1, r.label, r.other] = r.n
    rows = [r for r in rows if not r.link]
    kept = Tokens([0] * len(rows), [], [r["shape"] for r in rows], [], [(r.luhn, r.ip) for r in rows], [r.label for r in rows])
    return fit_field(kept, np.array([r.n for r in rows], float), links)


def _parts(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about PART_CHARS characters in all, and where each starts; NULL is empty."""
    at, part, size = 0, [], 0
    for k, text in enumerate(texts):
        text = text.as_py() or ""
        if part and size + len(text) > PART_CHARS:
            yield at, part
            at, part, size = k, [], 0
        part.append(text)
        size += len(text)
    if part:
        yield at, part


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Personal data of every document: counts of pattern matches, spans, base_sha256.

    Takes doc_id and text; other columns are ignored.  n_email, n_ip, n_card and
    n_phone count what the patterns find, and base_sha256 digests those spans.
    ``spans`` adds the tokens that the field is sure about and no pattern
    covers, all as kind:start:end by kind, then start, joined by commas.
    Positions count characters, the end is exclusive.  A NULL or empty text has
    none; repeated rows and NULL ids are each returned.  A text of 10 MB that is all
    numbers takes about 1 GB of memory.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, at, part in ((b, *p) for b in batches for p in _parts(b.column("text"))):
            texts = [(t, pattern_spans(t)) for t in part]
            tokens = find_tokens(texts)
            added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            belief = field.beliefs(tokens)
            for k in np.flatnonzero((np.array(tokens.label, int) == 0) & (belief[:, 1:].max(axis=1, initial=0) >= SURE)) if len(belief) else ():
                added[tokens.doc[k]].append((int(belief[k, 1:].argmax()), *tokens.span[k]))
            rows = []
            for (_, found), more in zip(texts, added, strict=True):
                base = [(k, *span) for k, kind in enumerate(KINDS) for span in found[kind]]
                written = [",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans) for spans in (base, sorted(base + more))]
                rows.append((*(len(found[kind]) for kind in KINDS), hashlib.sha256(written[0].encode()).hexdigest(), written[1]))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(part)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, f"doc_id long, {counts}, base_sha256 string, spans string")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and network addresses, card and phone numbers."""
    docs = read_corpus(spark, folder, "documents")
    return find_personal_data(docs, train_field(docs))
