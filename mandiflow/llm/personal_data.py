"""Find personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find what is written in the usual way. A semi-Markov
conditional random field adds what they miss, such as a phone number without
its country code or an address with spaces around its sign. It scores whole
candidate spans - their digits, signs, check digits and neighbours - and a
dynamic program over spans of bounded length chooses boundaries and kinds
together. It is trained on passages of the corpus, labelled by the patterns
and rewritten in part into forms that the patterns do not know.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.tables import learnt, read, text_chunks
from mandiflow.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Tokens in a span at most; a token is a run of letters and digits, or one sign.
LONGEST = 16
#: The model is trained on passages of this many documents at most, drawn by a hash of their ids.
TRAINING_DOCS = 300
#: Characters around a digit or @ that are looked at with it.
MARGIN = 30
#: A span is added only if it scores this much above ordinary text.
LEAST_SCORE = 2.0

FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_TRIGGER = re.compile(r"[0-9@]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """True when the last digit is the right check digit for those before it."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of what the fixed patterns find, by start and kind; matches that fail their check are dropped."""
    spans: list[Span] = []
    at, last = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > last and (text[begin - 1] in "._%+-" or (text[begin - 1].isascii() and text[begin - 1].isalnum())):
            begin -= 1
        found = _DOMAIN.match(text, at) if begin < at else None
        if found:
            last = found.end()
            spans.append((begin, last, 0))
        at = text.find("@", max(at + 1, last))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            spans.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((*m.span(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def passages(text: str) -> list[tuple[int, int]]:
    """The parts of a text that hold a digit or @, with a margin; the rest cannot hold personal data."""
    parts: list[list[int]] = []
    for m in _TRIGGER.finditer(text):
        a, b = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if parts and a <= parts[-1][1]:
            parts[-1][1] = b
        else:
            parts.append([a, b])
    return [(a, b) for a, b in parts]


class Candidates:
    """All spans of up to ``LONGEST`` tokens in a text, with their features.

    Position ``[i, l]`` stands for the span of ``l + 1`` tokens from token ``i``.
    A line feed ends spans, so passages can be joined with it.
    """

    def __init__(self, text: str):
        places = [m.span() for m in _TOKEN.finditer(text)]
        self.start, self.end = np.array(places, dtype=np.int64).reshape(-1, 2).T
        self.chars = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        c = self.chars[1:-1]
        digit = (c >= 48) & (c <= 57)
        value = np.where(digit, c.astype(np.int64) - 48, 0)
        doubled = np.where(value > 4, 2 * value - 9, 2 * value)
        index = np.cumsum(digit)
        number = np.array([text[a:b].isdecimal() for a, b in places], dtype=bool)
        wide = np.array([n and (b - a > 3 or int(text[a:b]) > 255) for n, (a, b) in zip(number, places, strict=True)], dtype=bool)
        runs, over = np.zeros((2, len(c)), dtype=bool)
        runs[self.start[number]] = True
        over[self.start[wide]] = True
        known = digit | np.isin(c, np.frombuffer("@.-_+%() ".encode("utf-32-le"), np.uint32))
        letter = np.isin(c, np.arange(97, 123)) | np.isin(c, np.arange(65, 91))
        self.sums = {name: np.concatenate([[0], np.cumsum(v, dtype=np.int64)]) for name, v in {
            "digit": digit, "at": c == 64, "dot": c == 46, "dash": c == 45, "space": c == 32, "bracket": (c == 40) | (c == 41),
            "letter": letter, "other": ~(known | letter), "line": c == 10, "runs": runs, "over": over,
            "odd": np.where(index % 2 == 1, value, doubled), "even": np.where(index % 2 == 0, value, doubled)}.items()}
        self.index = np.concatenate([[0], index])

    def features(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Features of the spans that start at tokens ``low`` to ``high``, and which of these spans may hold personal data."""
        first = np.arange(low, high)[:, None]
        last = first + np.arange(LONGEST)
        inside = last < len(self.end)
        a = np.broadcast_to(self.start[first], last.shape)
        b = self.end[np.minimum(last, len(self.end) - 1)]
        n = {name: s[b] - s[a] for name, s in self.sums.items()}
        check = np.where(self.index[b] % 2 == 1, n["odd"], n["even"]) % 10 == 0
        head, before, after = self.chars[a + 1], self.chars[a], self.chars[b + 1]
        word = lambda c: (c > 127) | ((c >= 48) & (c <= 57)) | ((c >= 65) & (c <= 90)) | ((c >= 97) & (c <= 122))
        d, plain = n["digit"], n["letter"] + n["other"] == 0
        features = np.stack([
            np.ones_like(inside), d == 0, (d > 0) & (d < 7), (d > 6) & (d < 10), (d > 9) & (d < 14), (d > 13) & (d < 20), d > 19,
            n["at"] == 1, n["at"] > 1, (n["at"] == 1) & (n["dot"] > 0) & (n["letter"] > 1), plain, n["letter"] > 0, n["other"] > 0,
            plain & (n["dot"] == 3) & (n["runs"] == 4) & (n["over"] == 0) & (d + 3 == b - a), n["over"] > 0,
            plain & (d > 13) & (d < 20) & check & (n["bracket"] + n["dot"] == 0), head == 43, head == 40, word(head),
            word(self.chars[b]), n["space"] > 3, (n["space"] > 0) & (n["letter"] > 0), (n["bracket"] > 0) & plain,
            (n["dash"] > 0) & plain & (d > 9), word(before) | np.isin(before, (43, 45, 46, 64)), word(after) | np.isin(after, (45, 64)),
        ], axis=2).astype(np.float32)
        return features, inside & (n["line"] == 0) & (d + n["at"] > 0)


N_FEATURES = Candidates("0").features(0, 1)[0].shape[2]


def _log_sum(x: np.ndarray) -> float:
    top = x.max()
    return float(top + np.log(np.exp(x - top).sum()))


def train(texts: list[str], labels: list[list[Span]], steps: int = 30, rate: float = 0.3, decay: float = 1e-3) -> np.ndarray:
    """Weights ``(feature, kind)`` that make the labelled spans of the texts most likely, by Adam on the exact gradient."""
    joined, shift, gold = "\n".join(texts), 0, []
    for text, spans in zip(texts, labels, strict=True):
        gold += [(a + shift, b + shift, kind) for a, b, kind in spans]
        shift += len(text) + 1
    weights = np.zeros((N_FEATURES, len(KINDS)))
    spans = Candidates(joined)
    n = len(spans.start)
    if not n:
        return weights
    features, allowed = spans.features(0, n)
    starts, ends = {int(s): i for i, s in enumerate(spans.start)}, {int(e): i for i, e in enumerate(spans.end)}
    target = np.zeros((n, LONGEST, len(KINDS)), dtype=np.float32)
    for a, b, kind in gold:
        if a in starts and b in ends and 0 <= ends[b] - starts[a] < LONGEST:
            target[starts[a], ends[b] - starts[a], kind] = 1
    rows = np.flatnonzero(allowed.ravel())
    flat, wanted = features.reshape(-1, N_FEATURES)[rows], target.reshape(-1, len(KINDS))[rows]
    from_, length = np.divmod(rows, LONGEST)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = flat @ weights
        total = np.full((n, LONGEST), -np.inf)
        total[from_, length] = np.logaddexp.reduce(score, axis=1)
        ahead, back = np.zeros(n + 1), np.zeros(n + 1 + LONGEST)
        ending = np.full((n + LONGEST, LONGEST), -np.inf)  # spans by their last token
        ending[from_ + length, length] = total[from_, length]
        for j in range(1, n + 1):
            most = min(j, LONGEST)
            ahead[j] = _log_sum(np.append(ahead[j - most : j][::-1] + ending[j - 1, :most], ahead[j - 1]))
        for i in range(n - 1, -1, -1):
            back[i] = _log_sum(np.append(back[i + 1 : i + 1 + LONGEST] + total[i], back[i + 1]))
        chance = np.exp(score + (ahead[from_] + back[from_ + length + 1] - ahead[n])[:, None])
        slope = flat.T @ (chance - wanted) / max(1, len(gold)) + decay * weights
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def best_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The set of separate spans with the highest total score above ``LEAST_SCORE`` each."""
    spans = Candidates(text)
    n = len(spans.start)
    gain = np.zeros((n + LONGEST, LONGEST), dtype=np.float32)  # by last token
    kind = np.zeros((n + LONGEST, LONGEST), dtype=np.int8)
    for low in range(0, n, 4096):
        features, allowed = spans.features(low, min(n, low + 4096))
        i, length = np.nonzero(allowed)
        score = features[i, length] @ weights
        gain[low + i + length, length] = score.max(axis=1) - LEAST_SCORE
        kind[low + i + length, length] = score.argmax(axis=1)
    best, chosen, filled = np.zeros(n + 1), {}, 0
    for j in np.flatnonzero((gain[:n] > 0).any(axis=1)) + 1:
        best[filled + 1 : j] = best[filled]
        most = min(j, LONGEST)
        options = best[j - most : j][::-1] + gain[j - 1, :most]
        options[gain[j - 1, :most] <= 0] = -1
        at = int(options.argmax())
        if options[at] > best[j - 1]:
            best[j], chosen[j] = options[at], at
        else:
            best[j] = best[j - 1]
        filled = int(j)
    out, j = [], filled
    while j > 0:
        if j in chosen:
            at = chosen[j]
            out.append((int(spans.start[j - 1 - at]), int(spans.end[j - 1]), int(kind[j - 1, at])))
            j -= at + 1
        else:
            j -= 1
    return out[::-1]


def _rewritten(text: str, spans: list[Span], number: int) -> tuple[str, list[Span]]:
    """The same passage with its personal data in a form that the patterns miss, and the new places."""
    out, places, at = "", [], 0
    for a, b, kind in spans:
        if a < at:
            continue
        span = text[a:b]
        if kind == 0:
            span = span.replace("@", " @ ")
        elif kind == 3:
            span = re.sub(r"^\+[0-9]{1,3}[ .-]+", "", span)
            span = span if number % 2 else span.replace("(", "").replace(") ", "-")
        out += text[at:a]
        places.append((len(out), len(out) + len(span), kind))
        out, at = out + span, b
    return out + text[at:], places


def fit_finder(docs: DataFrame, rows: int = TRAINING_DOCS) -> np.ndarray:
    """Train on the passages of at most ``rows`` documents that hold digits or an @."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([pa.array([t[a:b] for t in texts for a, b in passages(t)[:20] if b - a < 400], pa.string())],
                                             names=["passage"])

    picked = docs.where("text rlike '[0-9@]'").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id", "left_semi")

    def learn(found: list[tuple]) -> np.ndarray:
        texts, labels = [], []
        for number, text in enumerate(sorted({r[0].replace("\n", " ") for r in found})[: 2 * rows]):
            spans = pattern_spans(text)
            texts.append(text)
            labels.append(spans)
            if spans and number % 3 == 0:
                text, spans = _rewritten(text, spans, number)
                texts.append(text)
                labels.append(spans)
        return train(texts, labels)

    return learnt(sample.mapInArrow(cut, "passage string"), learn)


def added_spans(texts: list[str], known: list[list[Span]], weights: np.ndarray) -> list[list[Span]]:
    """For each text, the model's spans that touch none of the ``known`` ones."""
    parts = [(i, a, b) for i, t in enumerate(texts) for a, b in passages(t)]
    out: list[list[Span]] = [[] for _ in texts]
    joined = "\n".join(texts[i][a:b].replace("\n", " ") for i, a, b in parts)
    begin = np.concatenate([[0], np.cumsum([b - a + 1 for _, a, b in parts])]).astype(np.int64)
    for s, e, kind in best_spans(joined, weights):
        k = int(np.searchsorted(begin, s, side="right")) - 1
        i, a, _ = parts[k]
        s, e = s - int(begin[k]) + a, e - int(begin[k]) + a
        if all(e <= x or s >= y for x, y, _ in known[i]):
            out[i].append((s, e, kind))
    return out


def _text_of(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], s[2])))


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Counts and places of personal data for every row of ``docs(doc_id, text)``.

    ``spans`` lists ``kind:start:end`` in code points, those of the patterns
    and those the model adds; the counts and ``base_sha256`` cover the patterns
    alone. A null text counts as empty. Repeated rows come back as often, a
    null ``doc_id`` stays null, other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches, chars=2_000_000):
            known = [pattern_spans(t) for t in texts]
            more = added_spans(texts, known, weights)
            count = [[sum(s[2] == k for s in spans) for spans in known] for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(c, pa.int64()) for c in count),
                 pa.array([hashlib.sha256(_text_of(s).encode()).hexdigest() for s in known]),
                 pa.array([_text_of(s + m) for s, m in zip(known, more, strict=True)]), pa.array([len(m) for m in more], pa.int64())],
                names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, FOUND)


def mask_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with every span in its ``text`` replaced by its kind in angle brackets; a null text stays null."""
    ship_package(docs.sparkSession)
    place = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(place).to_pylist()
                known = [pattern_spans(t or "") for t in texts]
                masked = []
                for text, spans, more in zip(texts, known, added_spans([t or "" for t in texts], known, weights), strict=True):
                    out, last = [], 0
                    for a, b, kind in sorted(spans + more):
                        if a >= last:
                            out += [text[last:a], f"<{KINDS[kind]}>"]
                        last = max(last, b)
                    masked.append(None if text is None else "".join(out) + text[last:])
                yield part.set_column(place, part.schema.field(place), pa.array(masked, part.schema.field(place).type))

    return docs.mapInArrow(mask, docs.schema)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    docs = read(spark, tables_dir, "documents")
    return find_personal_data(docs, fit_finder(docs))
