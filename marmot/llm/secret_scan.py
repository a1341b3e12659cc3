"""Secrets in texts: three exact patterns, and a small network for the rest.

The patterns find keyword assignments, access keys and long hexadecimal runs.
Every other long run of token characters with a digit is a candidate.  A
convolutional network over characters reads the candidate with its surrounding
context and decides.  It is trained in NumPy on a bounded sample of examples.
Positives are the patterns' findings, also moved to ordinary prose, away from
their keyword, and keys of other alphabets and lengths made in their place;
negatives are UUIDs and runs that are plainly numbers, paths or joined words.  Whatever else no pattern finds has no label.  The network is calibrated
on examples held back, and its threshold is the highest that still finds the
wanted share of held-back secrets in prose, where no keyword gives them away.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from marmot.session import fresh_path
from marmot.sources.materialize import materialize

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS, HEX = re.compile("AKIA[A-Z0-9]{12,}"), re.compile("[0-9a-f]{32,}")
#: A whole run of token characters, 16 or more, that holds a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
#: A run that is only numbers and words, joined or in a path.
HARMLESS = re.compile(r"[+/_=-]*(?:(?:[A-Z]?[a-z]{2,}(?:[A-Z][a-z]{2,})*[0-9]{0,4}|[A-Z]{2,}|[0-9]+)(?:[+/_=-]+|$))+")
PROSE = re.compile(r"[A-Za-z]{3,12}(?= )")
KINDS = ["assign", "access", "hex", "learned"]

#: Alphabets of the keys that are made from each finding, and how many are made.
ALPHABETS = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
             string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits]
KEYS = 128

#: Characters of a candidate that one reading covers, and of context on either side.
PIECE, CONTEXT = 64, 24
WIDTH, FILTERS, ALPHABET = 5, 16, 129
#: Most examples of each group that the network learns from.
SAMPLE = 3000
RECALL = 0.99


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all matches of the three patterns."""
    low = text.lower()
    spans = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if any(word in low for word in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    return sorted(spans)


def readings(text: str, start: int, end: int) -> np.ndarray:
    """Codes of a candidate with its context, one row for each piece of it."""
    rows = []
    for at in range(start, end, PIECE):
        part = " " * max(0, CONTEXT - at) + text[max(0, at - CONTEXT): min(at + PIECE, end) + CONTEXT]
        part = part.ljust(PIECE + 2 * CONTEXT).encode("utf-32-le", "surrogatepass")
        rows.append(np.minimum(np.frombuffer(part, np.uint32), ALPHABET - 1))
    return np.array(rows, np.int16)


class Example(NamedTuple):
    """A run to learn from; `group` is a secret in its place, one in prose, a number, or words."""

    group: int
    run: str
    codes: bytes


IN_PLACE, IN_PROSE, NUMBER, WORDS = range(4)


def made_key(run: str) -> str:
    """A random key in another alphabet and length, the same for the same run."""
    draw = random.Random(xxh3_64_intdigest(run.encode()))
    letters = draw.choice(ALPHABETS)
    key = "".join(draw.choices(letters, k=draw.randint(16, 56)))
    at = draw.randrange(len(key))
    return key[:at] + draw.choice("0123456789") + key[at + 1:]


def made_identifier(seed: str) -> str:
    """A harmless identifier: hexadecimal digits in the groups of a UUID, the same for the same seed."""
    digits = f"{random.Random(seed).getrandbits(128):032x}"
    return "-".join([digits[:8], digits[8:12], digits[12:16], digits[16:20], digits[20:]])


def examples(text: str) -> Iterator[Example]:
    """Labelled runs of a text, keys made from them, and some of its words joined to a harmless run."""
    known = base_spans(text)
    prose = [m for m in islice(PROSE.finditer(text), 64)
             if not any(start <= m.end() and m.start() < end for start, _, end in known)]

    def in_prose(group: int, run: str, turn: int) -> Example:
        at = prose[turn % len(prose)].end() + 1 if prose else 0
        around = (text[max(0, at - CONTEXT):at], text[at:at + CONTEXT]) if prose else ("", "")
        whole = f"{around[0]}{run} {around[1]}"
        return Example(group, run, readings(whole, len(around[0]), len(around[0]) + len(run))[0].tobytes())

    for turn, (start, kind, end) in enumerate(known):
        run = text[start:end]
        if kind == 0:
            run = ASSIGN.match(run)[2]
        if CANDIDATE.fullmatch(run) and not HARMLESS.fullmatch(run):
            yield Example(IN_PLACE, run, readings(text, start, end)[0].tobytes())
            yield in_prose(IN_PROSE, run, turn)
            for copy in range(KEYS):
                yield in_prose(IN_PROSE, made_key(f"{run}{copy}"), turn + copy + 1)
    for start, end in candidates(text, known):
        run = text[start:end]
        if HARMLESS.fullmatch(run):
            yield Example(WORDS if re.search("[a-zA-Z]", run) else NUMBER, run, readings(text, start, end)[0].tobytes())
    if len(prose) >= 4:
        joined = "-_/"[len(text) % 3].join([*(m[0] for m in prose[:4]), str(len(text))])
        yield in_prose(WORDS, joined, len(text))
        first, *rest = (m[0] for m in prose[:4])
        yield in_prose(WORDS, f"/{first}{len(text) % 100}/" + "/".join(rest), len(text) + 3)
        yield in_prose(WORDS, made_identifier(joined), len(text) + 1)
        yield in_prose(NUMBER, str(random.Random(joined).randrange(10**15, 10**20)), len(text) + 2)


class Network(NamedTuple):
    """One convolution over characters, the highest response of each filter, a logistic unit."""

    filters: np.ndarray  # by offset, character and filter
    weights: np.ndarray
    bias: float
    slope: float = 1.0  # calibration of the score
    shift: float = 0.0
    threshold: float = 0.5

    def responses(self, codes: np.ndarray) -> np.ndarray:
        last = codes.shape[1] - WIDTH + 1
        return sum(self.filters[k][codes[:, k: k + last]] for k in range(WIDTH))

    def scores(self, codes: np.ndarray) -> np.ndarray:
        parts = [np.maximum(self.responses(codes[at: at + 512]).max(axis=1), 0) @ self.weights + self.bias
                 for at in range(0, len(codes), 512)]
        return np.concatenate(parts) if parts else np.empty(0)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.scores(codes) + self.shift, -30, 30)))


def train(codes: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 128,
          rate: float = 0.01, seed: int = 1, hold: np.ndarray | None = None) -> Network:
    """Fit by Adam on four fifths of the examples; calibrate and set the threshold on the rest.

    `hold` says which examples are the rest; by default they are drawn.
    """
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(labels))
    held, fit = order[: len(order) // 5 + 1], order[len(order) // 5 + 1:]
    if hold is not None:
        held, fit = order[hold[order]], order[~hold[order]]
    if len(set(labels[fit])) < 2 or not labels[held].any():
        held = fit = order
    sides = [fit[labels[fit] == side] for side in (0, 1)]
    values = [draw.normal(0, 0.1, (WIDTH, ALPHABET, FILTERS)), draw.normal(0, 0.3, FILTERS), np.zeros(1)]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        rows = np.concatenate([draw.choice(side, batch // 2) for side in sides])  # both labels weigh alike
        x, y = codes[rows], labels[rows]
        network = Network(values[0], values[1], values[2][0])
        found = network.responses(x)
        top, best = found.argmax(axis=1), np.maximum(found.max(axis=1), 0)
        error = (1 / (1 + np.exp(-np.clip(best @ values[1] + values[2], -30, 30))) - y) / len(y)
        slopes = [np.zeros_like(values[0]), best.T @ error, error.sum(keepdims=True)]
        back = error[:, None] * values[1] * (best > 0)
        for k in range(WIDTH):
            np.add.at(slopes[0][k], (np.take_along_axis(x, top + k, axis=1), np.arange(FILTERS)), back)
        for value, slope, mean, square in zip(values, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    network = Network(values[0], values[1], float(values[2][0]))
    scores, y = network.scores(codes[held]), labels[held]
    line = np.array([1.0, 0.0])
    inputs = np.stack([scores, np.ones(len(scores))], axis=1)
    for _ in range(200):  # logistic calibration, held near the identity
        error = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30))) - y
        line -= 0.1 * (inputs.T @ error / len(y) + 0.01 * (line - [1, 0])) / max(1.0, float(np.abs(scores).mean()))
    network = network._replace(slope=float(line[0]), shift=float(line[1]))
    wanted = np.sort(network.probabilities(codes[held][y == 1]))
    return network._replace(threshold=float(wanted[int((1 - RECALL) * len(wanted))]))


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long runs of token characters outside the known spans."""
    taken = np.zeros(len(text) if known else 0, bool)
    for start, _, end in known:
        taken[start:end] = True
    return [m.span() for m in CANDIDATE.finditer(text) if not taken[m.start(): m.end()].any()]


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SAMPLE runs of each group with the smallest hashes; one example for each run."""
    kept: list[dict[int, bytes]] = [{} for _ in range(WORDS + 1)]
    last = [2**63] * len(kept)
    for batch in batches:
        for text in batch["text"]:
            for group, run, codes in examples(text):
                code = xxh3_64_intdigest(run.encode()) >> 1
                if code <= last[group]:
                    kept[group][code] = min(codes, kept[group].get(code, codes))
                    if len(kept[group]) >= 2 * SAMPLE:
                        kept[group] = dict(sorted(kept[group].items())[:SAMPLE])
                        last[group] = max(kept[group])
    yield pd.DataFrame([(group, code, codes) for group, found in enumerate(kept)
                        for code, codes in sorted(found.items())[:SAMPLE]], columns=["group", "run", "codes"])


def learn_secrets(docs: DataFrame, text_col: str = "text") -> Network | None:
    """Train on a bounded sample of the labelled runs of all texts; None if one label is missing."""
    found = materialize(
        docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
        .mapInPandas(_examples, "group int, run long, codes binary"), fresh_path(docs.sparkSession, "secret-examples"))
    sample = [row for group in range(WORDS + 1) for row in found.where(F.col("group") == group)
              .groupBy("group", "run").agg(F.min("codes").alias("codes")).orderBy("run").limit(SAMPLE).collect()]
    return learn([(row["group"], row["run"], bytes(row["codes"])) for row in sample])


def learn(found: list[tuple[int, int, bytes]]) -> Network | None:
    """Train on (group, hash of the run, codes), with a fifth of the runs held back."""
    groups, runs = np.array([one[0] for one in found]), np.array([one[1] for one in found])
    labels = (groups <= IN_PROSE).astype(int)
    if len(set(labels.tolist())) < 2:
        return None
    hold = runs % 5 == 0
    use = ~hold | (groups != IN_PLACE)  # held-back secrets are judged without their keyword
    codes = np.stack([np.frombuffer(one[2], np.int16) for one in found])
    return train(codes[use], labels[use], hold=hold[use])


def _scan(batches: Iterator[pd.DataFrame], network: Network | None) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans, read, owners = [], [], []
        for row, text in enumerate(batch["text"]):
            known = base_spans(text or "")
            spans.append([(start, kind, end, 1.0) for start, kind, end in known])
            for start, end in candidates(text or "", known) if network else []:
                parts = readings(text, start, end)
                read.append(parts)
                owners += [(row, start, end)] * len(parts)
        best: dict[tuple[int, int, int], float] = {}
        if read:
            for owner, chance in zip(owners, network.probabilities(np.concatenate(read)).tolist()):
                best[owner] = max(chance, best.get(owner, 0.0))
        for (row, start, end), chance in best.items():
            if chance >= network.threshold:
                spans[row].append((start, 3, end, chance))
        yield pd.DataFrame({"id": batch["id"], "spans": [
            [{"kind": KINDS[kind], "start": start, "end": end, "score": score}
             for start, kind, end, score in sorted(found)] for found in spans]})


def find_secrets(docs: DataFrame, network: Network | None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """All secret spans of each text, by start and then kind; one row per input row.

    Positions count characters from 0, ends are exclusive.  Patterns score 1.
    Without a network only the patterns are used.  A null text has no spans.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(partial(_scan, network=network), f"id {kind}, spans "
                         "array<struct<kind:string,start:long,end:long,score:double>>")
            .withColumnRenamed("id", id_col))


def secret_report(docs: DataFrame) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs, learn_secrets(docs)).select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
