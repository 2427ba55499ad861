"""Personal data in text: certain patterns, and further spans by weak supervision.

Emails, IP addresses, card numbers and phone numbers of certain form always
count. Looser candidates (secrets, local phone numbers, card-like digits) are
judged by three labelers that vote or abstain: one by shape, one by lists of
known beginnings, one by the words before. Expectation maximisation estimates
from all votes how far each labeler can be trusted, and a logistic classifier is
trained on the resulting probabilities to make the final decision.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "secret"]
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield "email", start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def certain_spans(text: str | None) -> list[Span]:
    """``(kind, start, end)`` of the certain patterns by kind, then start."""
    text = text or ""
    spans = list(_emails(text))
    if not _DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


_LOOSE = {
    "secret": re.compile(r"(?<![\w+/=-])[A-Za-z0-9_+/=-]{20,}+(?![\w+/=-])"),
    "phone": re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "card": re.compile(r"(?<![\w.-])[0-9]{13,19}+(?![\w-])"),
}
_BEFORE = {
    "secret": re.compile(r"token|key|secret|passw|auth|bearer", re.I),
    "phone": re.compile(r"phone|call|tel|fax|mobile", re.I),
    "card": re.compile(r"card|visa|master|amex|credit", re.I),
}
#: how keys that services issue look: their first characters, then what follows
_KEYS = re.compile("|".join([
    r"(AKIA|ASIA)[A-Z0-9]{16}$",
    r"AIza[\w-]{35}$",
    r"eyJ[\w-]{17,}",
    r"gh[opsru]_[A-Za-z0-9]{36,}$",
    r"github_pat_\w{22,}$",
    r"glpat-[\w-]{20,}$",
    r"hf_[A-Za-z0-9]{30,}$",
    r"npm_[A-Za-z0-9]{36}$",
    r"pypi-[\w-]{50,}$",
    r"[prs]k_(live|test)_[A-Za-z0-9]{16,}$",
    r"sk-[\w-]{20,}$",
    r"xox[abeoprs]-[A-Za-z0-9-]{10,}$",
]))
_TURNS = re.compile(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")
_CARD_STARTS = {13: "4", 15: "3", 16: "2456", 19: "46"}


def _votes(kind: str, found: str, before: str) -> tuple[int, int, int, int]:
    """Shape, list, context and mixture labelers: 1 for, -1 against, 0 abstains.

    The last one tells keys, in which letters and digits alternate, from paths, file
    names and titles, in which words and numbers stand apart.
    """
    mixed = 0
    digits = len(_DIGIT.findall(found))
    if kind == "secret":
        letters = sum(map(str.isalpha, found))
        shape = 1 if digits >= 4 and letters >= 4 and len(set(found)) >= 8 else -1
        listed = 1 if _KEYS.match(found) else 0
        turns = len(_TURNS.findall(found))
        mixed = 1 if turns >= 4 else (-1 if turns < 2 and not listed else 0)
    elif kind == "phone":
        shape, listed = (1 if found[0] == "(" or "-" in found else -1), (-1 if found.lstrip("(")[0] in "01" else 1)
    else:
        shape = 1 if passes_luhn(found) else -1
        listed = 1 if found[0] in _CARD_STARTS.get(len(found), "") else -1
    context = 1 if _BEFORE[kind].search(before) else (0 if kind == "phone" else -1)
    return shape, listed, context, mixed


def candidates(text: str | None, certain: list[Span]) -> Iterator[tuple[Span, tuple]]:
    """Looser spans apart from the certain ones, with their votes and shape."""
    text = text or ""
    if not _DIGIT.search(text):
        return
    taken = list(certain)
    for kind, pattern in _LOOSE.items():
        for m in pattern.finditer(text):
            start, end = m.span()
            if _DIGIT.search(m[0]) and not any(s < end and start < e for _, s, e in taken):
                votes = _votes(kind, m[0], text[max(0, start - 24):start])
                taken.append((kind, start, end))
                yield (kind, start, end), (kind, *votes, min(9, (end - start) // 8), min(9, len(set(m[0])) // 2))


VOTES = ["shape", "listed", "context", "mixed"]
CELL = ["kind", *VOTES, "length", "variety"]


@dataclass
class SpanClassifier:
    """Weights by kind; a kind without any is never added."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    reliability: dict[str, np.ndarray] = field(default_factory=dict)

    def accepts(self, cell: tuple) -> bool:
        """Whether a candidate is personal data; one made of ordinary words never is."""
        if cell[1 + VOTES.index("mixed")] < 0:
            return False
        weights = self.weights.get(cell[0])
        return weights is not None and float(np.array([1, *cell[1:]]) @ weights) > 0


def aggregate_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each vote pattern to be personal data, and each labeler's reliability."""
    trust, share = np.full(votes.shape[1], 0.8), 0.5
    for _ in range(rounds):
        lean = votes @ np.log(trust / (1 - trust)) + np.log(share / (1 - share))
        p = 1 / (1 + np.exp(-lean))
        agree = np.where(votes > 0, p[:, None], 1 - p[:, None])
        cast = (votes != 0) * counts[:, None]
        trust = np.clip(((agree * cast).sum(0) + 4) / (cast.sum(0) + 5), 0.55, 0.99)
        share = float(np.clip((p * counts).sum() / counts.sum(), 0.05, 0.95))
    return p, trust


def fit_spans(cells: pd.DataFrame) -> SpanClassifier:
    """Fit on the counts ``n`` of each kind, vote pattern and shape."""
    model = SpanClassifier()
    for kind, part in cells.groupby("kind"):
        votes, n = part[VOTES].to_numpy(float), part["n"].to_numpy(float)
        p, model.reliability[kind] = aggregate_votes(votes, n)
        x = np.c_[np.ones(len(part)), votes, part[["length", "variety"]].to_numpy(float)]
        w, n = np.zeros(x.shape[1]), n / n.max()
        for _ in range(50):
            q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w -= np.linalg.solve((x * (n * q * (1 - q))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (n * (q - p)) + 0.01 * w)
        model.weights[kind] = w
    return model


def train_spans(docs: DataFrame) -> SpanClassifier:
    """Count the votes on all candidates of all texts where they are, and fit on the counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = Counter(cell for batch in batches for t in batch["text"] for _, cell in candidates(t, certain_spans(t)))
        yield pd.DataFrame([(*cell, n) for cell, n in cells.items()], columns=[*CELL, "n"])

    kinds = "kind string, shape int, listed int, context int, mixed int, length int, variety int, n long"
    return fit_spans(docs.select("text").mapInPandas(count, kinds).groupBy(*CELL).agg(F.sum("n").alias("n")).toPandas().sort_values(CELL))


def find_spans(text: str | None, model: SpanClassifier) -> tuple[list[Span], list[Span]]:
    """The certain spans, and all spans, by kind and start."""
    certain = certain_spans(text)
    added = [span for span, cell in candidates(text, certain) if model.accepts(cell)]
    return certain, sorted(certain + added, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def redact(text: str | None, model: SpanClassifier) -> str | None:
    """The text with each span replaced by its kind in brackets; null stays null."""
    if text is None:
        return None
    out, done = [], 0
    for kind, start, end in sorted(find_spans(text, model)[1], key=lambda s: s[1:]):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_texts(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """Replace personal data in ``text``; other columns stay as they are."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t, model) for t in texts], dtype="object")

    return docs.withColumn("text", clean("text"))
