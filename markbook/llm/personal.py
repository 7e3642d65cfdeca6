"""Personal data in texts, by labelers that vote and a classifier that learns from their votes.

Strict patterns always count.  Beyond them, looser candidates (numbers, names, account numbers and
spelled-out mail addresses) are judged by several labelers: form, check digits, gazetteers, and words
that speak for or against.  None of them is trusted: expectation-maximisation estimates how reliable
each is from how they agree over the whole corpus, and the resulting probabilities train the
classifier that decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.common import stored, texts

#: In the order in which spans with equal starts are reported; the first four are the strict ones.
KINDS = ("email", "ip", "card", "phone", "number", "name", "iban", "spelled_email")
STRICT = 4
SPANS = "array<struct<start:int,kind_order:int,end:int,kind:string>>"
CANDIDATES = "array<struct<start:int,kind_order:int,end:int,strict:boolean,x:array<int>>>"

#: Given names common in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
Alexander Alice Ana Anna Anne Antonio Ben Carlos Carmen Charles Charlotte Claire Daniel David Elena Elizabeth Emma
Francisco Hans Helga Isabel James Jan Javier Jean John Jose Juan Julia Karl Klaus Laura Louis Lucia Maria Marie Mark
Martin Mary Michael Nicole Olivia Paul Pedro Peter Philippe Pierre Robert Sarah Sofia Sophie Stefan Susan Thomas
Ursula William Wolfgang""".split())
#: Words shortly before personal data, in the same languages.
SPEAKS_FOR = re.compile(r"\b(?:phone|tel|telefon|téléphone|teléfono|mobile|handy|fax|call|anruf|appel|llam|e-?mail|mail|correo|"
                        r"contact|kontakt|name|nom|nombre|mr|mrs|ms|dr|herr|frau|mme|señora?|iban|account|konto|compte|cuenta)\b", re.I)
#: Words and signs shortly before other numbers and codes.
SPEAKS_AGAINST = re.compile(r"(?:\b(?:token|secret|key|order|invoice|version|isbn|issn|doi|sha|hash|id|no|nr|rechnung|facture|factura)\b|[#$€£=]) *[\"':=]* *$", re.I)
NATIONAL_PHONE = re.compile(r"(?:0[0-9]{1,4}[ /-]?[0-9]{3,4}[ -]?[0-9]{3,5}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})\Z")
CONTEXT = 32  # characters before a span that the labelers read

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = {
    "number": re.compile(r"[0-9(](?:[ ()./-]{0,3}[0-9]){6,}"),
    "name": re.compile(r"[A-ZÀ-Þ][a-zß-ÿ]++(?: [A-ZÀ-Þ][a-zß-ÿ]++){1,2}"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "spelled_email": re.compile(r"[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]{2,63}){1,4}", re.I),
}
_LOCAL_BEFORE = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?\Z")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_checks(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of mail addresses, IPv4 addresses, payment cards and international phone numbers.

    Each kind's matches are the leftmost ones that don't overlap; those that fail a check are dropped.
    All are found in time proportional to the text.
    """
    found, last = [], 0
    for m in _AT_DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            last = m.end()
    for m in _DOTTED.finditer(text):
        parts, at = m.group().split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                found.append((at, 1, end))
            at = end + 1
    for m in _DIGITS.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_only_digits(m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of what may be personal data too."""
    for kind, pattern in _LOOSE.items():
        for m in pattern.finditer(text):
            start = m.start()
            if kind == "spelled_email":
                local = _LOCAL_BEFORE.search(text[max(0, start - 65):start])
                if not local:
                    continue
                start -= len(local.group())
            # Capitalised words are everywhere: only a given name or an introduction makes them candidates.
            if kind == "name" and m.group().split()[0] not in GIVEN_NAMES and not SPEAKS_FOR.search(text[max(0, start - 12):start]):
                continue
            yield start, KINDS.index(kind), m.end()


LABELERS = 5


def features(text: str, start: int, kind: int, end: int) -> list[int]:
    """The labelers' votes (1: personal, -1: not, 0: no opinion), the kind, and the span's surroundings."""
    span, before = text[start:end], text[max(0, start - CONTEXT):start]
    digits, name = _only_digits(span), KINDS[kind]
    form = 1 if kind < STRICT or name in ("iban", "spelled_email") or name == "number" and NATIONAL_PHONE.match(span) else 0
    if name == "card" or name == "number" and 14 <= len(digits) <= 19:
        checks = 1 if luhn(digits) else -1
    elif name == "iban":
        checks = 1 if iban_checks(span) else -1
    else:
        checks = 0
    listed = (1 if span.split()[0] in GIVEN_NAMES else -1) if name == "name" else 0
    glued = (text[start - 1:start] + text[end:end + 1]).isalnum()
    votes = [form, checks, listed, int(bool(SPEAKS_FOR.search(before))), -int(bool(SPEAKS_AGAINST.search(before)) or glued)]
    return [*votes, *(int(kind == k) for k in range(len(KINDS))), int(len(digits) > 15), int(glued)]


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each pattern of ``votes`` is personal data, by expectation-maximisation.

    Every labeler has its own chance of each vote for personal data and for other text; ``counts``
    tells how often a pattern occurs.  The majority of votes gives the first guess.
    """
    lean = votes.sum(1)
    chance = np.where(lean > 0, 0.9, np.where(lean < 0, 0.1, 0.3))
    for _ in range(rounds):
        score = np.zeros(len(votes))
        for weight, sign in ((counts * chance, 1), (counts * (1 - chance), -1)):
            score += sign * np.log(weight.sum() + 1)
            for labeler in votes.T:
                for vote in (-1, 0, 1):
                    at = labeler == vote
                    score[at] += sign * np.log((weight[at].sum() + 1) / (weight.sum() + 3))
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return chance


def fit_classifier(x: np.ndarray, chance: np.ndarray, counts: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights, the last one constant, of a logistic regression on probabilistic labels (Newton's method)."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    share, weights = counts / max(1, counts.sum()), np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (chance - p)) - 1e-3 * weights
        weights += np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights)), slope)
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans, an array of (start, kind_order, end, kind) in order, for every document.

    Places are code points, ends exclusive.  Spans of the strict kinds are always reported, others
    where the classifier finds personal data likelier than not.  Null and empty texts have no spans;
    repeated rows and rows without an id are scanned like any other; an empty table gives an empty
    result.
    """
    @F.pandas_udf(CANDIDATES)
    def scan(text: pd.Series) -> pd.Series:
        out = []
        for t in text:
            strict = strict_spans(t)
            taken = np.array([(a, b) for a, _, b in strict], np.int64).reshape(-1, 2)
            free = [s for s in loose_spans(t) if not ((taken[:, 0] < s[2]) & (taken[:, 1] > s[0])).any()]
            out.append([{"start": a, "kind_order": k, "end": b, "strict": k < STRICT, "x": features(t, a, k, b)} for a, k, b in strict + free])
        return pd.Series(out, dtype=object)

    found = stored(texts(docs).select("doc_id", scan("text").alias("candidates")), "personal-data")
    # As many rows as there are different lists of small numbers, whatever the corpus holds.
    patterns = found.select(F.explode("candidates.x").alias("x")).groupBy("x").count().collect()
    x = np.array([p["x"] for p in patterns], np.int64).reshape(-1, LABELERS + len(KINDS) + 2)
    counts = np.array([p["count"] for p in patterns], float)
    weights = fit_classifier(x, estimate_reliabilities(x[:, :LABELERS], counts), counts)

    def personal(c: Column) -> Column:
        terms = F.zip_with(c["x"], F.array(*map(F.lit, weights[:-1].tolist())), lambda value, weight: value * weight)
        return c["strict"] | (F.aggregate(terms, F.lit(float(weights[-1])), lambda total, term: total + term) > 0)

    kinds = F.array(*map(F.lit, KINDS))
    span = lambda c: F.struct(c["start"].alias("start"), c["kind_order"].alias("kind_order"), c["end"].alias("end"),
                              F.element_at(kinds, c["kind_order"] + 1).alias("kind"))
    return found.select("doc_id", F.array_sort(F.transform(F.filter("candidates", personal), span)).cast(SPANS).alias("spans"))
