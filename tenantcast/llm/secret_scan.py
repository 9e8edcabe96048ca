"""Finding credentials in texts: by fixed patterns, and by formats learned from what those find.

The values that the patterns find are labelled credentials. A prefix tree of each
kind's values is folded into a probabilistic automaton: two of its states become one
where their ways onward agree within chance. Ordinary long tokens, with and without digits, give two
more. Any token that an automaton of credentials finds far likelier than both of these
is reported too, so a password is found where its name doesn't stand beside it.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tenantcast.llm.text_blocks import map_texts

# Kinds in the order in which spans that start together are listed.
ASSIGN, ACCESS, HEX, FORMAT = "assign", "access", "hex", "format"
# Kinds of ordinary tokens. Rare ones with digits would drown among words.
ORDINARY = {False: "word", True: "number"}
DIGIT = re.compile("[0-9]")
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_.-]{11,}[A-Za-z0-9+/]={0,2}")
MIN_VALUE = 6

# What learning reads at most: distinct values of each kind, and their length.
SAMPLE_VALUES = 1000
SAMPLE_CHARS = 100
MIN_SAMPLE = 20  # values below which a kind has no format of its own

UNSEEN = math.log(1e-4)

Span = tuple[int, str, int]


def pattern_spans(text: str) -> list[tuple[Span, str]]:
    """Spans of the fixed patterns, each with the credential in it."""
    found = [((m.start(), ASSIGN, m.end()), m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [((m.start(), kind, m.end()), m[0]) for kind, pattern in ((ACCESS, ACCESS_KEY), (HEX, HEX_RUN)) for m in pattern.finditer(text)]
    return found


def free_tokens(text: str, spans: Iterable[Span]) -> Iterable[re.Match]:
    """Long tokens that overlap none of the spans."""
    taken = deque(sorted((start, end) for start, _, end in spans))
    for token in TOKEN.finditer(text):
        while taken and taken[0][1] <= token.start():
            taken.popleft()
        if not taken or taken[0][0] >= token.end():
            yield token


@dataclass
class FormatAutomaton:
    """Log-probabilities of the next character and state; '' ends a value."""
    moves: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, value: str, unseen: float) -> float:
        """Of the whole value. A character not seen in a state counts as ``unseen`` and keeps the state."""
        total, state = 0.0, 0
        for char in value:
            cost, state = self.moves[state].get(char, (unseen, state))
            total += cost
        return total + self.moves[state].get("", (unseen, 0))[0]


def learn_format(values: Iterable[str], certainty: float = 0.05) -> FormatAutomaton:
    """Merge the states of the values' prefix tree that agree within the Hoeffding bound at ``certainty``."""
    ways: list[dict[str, list[int]]] = [{}]  # of each state: character -> [count, next state]
    for value in values:
        state = 0
        for char in value:
            way = ways[state].setdefault(char, [0, len(ways)])
            if way[1] == len(ways):
                ways.append({})
            way[0] += 1
            state = way[1]
        ways[state].setdefault("", [0, -1])[0] += 1
    bound = math.sqrt(0.5 * math.log(2 / certainty))

    def agree(one: int, other: int) -> bool:
        pairs = [(one, other)]
        while pairs:
            a, b = (ways[state] for state in pairs.pop())
            n, m = (sum(count for count, _ in way.values()) for way in (a, b))
            if not n or not m:
                continue
            allowed = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(a.get(char, (0,))[0] / n - b.get(char, (0,))[0] / m) > allowed for char in a.keys() | b.keys()):
                return False
            pairs += [(a[char][1], b[char][1]) for char in a.keys() & b.keys() if char]
        return True

    def fold(into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            kept, gone = pairs.pop()
            for char, (count, following) in ways[gone].items():
                way = ways[kept].get(char)
                if way is None:
                    ways[kept][char] = [count, following]
                else:
                    way[0] += count
                    if char:
                        pairs.append((way[1], following))

    settled = [0]
    while True:
        # Ways from settled states into trees that aren't; the most used goes first.
        open_ways = [way for state in settled for char, way in ways[state].items() if char and way[1] not in settled]
        if not open_ways:
            break
        way = max(open_ways, key=lambda way: way[0])
        tree = way[1]
        match = next((state for state in settled if agree(state, tree)), None)
        if match is None:
            settled.append(tree)
        else:
            way[1] = match
            fold(match, tree)
    place = {state: i for i, state in enumerate(settled)}
    return FormatAutomaton([
        {char: (math.log(count / sum(c for c, _ in ways[state].values())), place.get(following, 0))
         for char, (count, following) in ways[state].items()} for state in settled])


@dataclass
class SecretFormats:
    credentials: dict[str, FormatAutomaton]
    ordinary: dict[str, FormatAutomaton]

    def odds(self, token: str) -> float:
        """How much likelier the token is as a credential, as a logarithm. Formats allow no unseen character."""
        secret = max((a.log_likelihood(token, -math.inf) for a in self.credentials.values()), default=-math.inf)
        if secret == -math.inf:
            return secret
        return secret - max((a.log_likelihood(token, UNSEEN) for a in self.ordinary.values()), default=len(token) * UNSEEN)


def learn_formats(documents: DataFrame, text: str = "text", sample_values: int = SAMPLE_VALUES) -> SecretFormats:
    """Learn the formats of credentials from the values that the patterns find in all texts.

    Of each kind's distinct values of up to ``SAMPLE_CHARS`` characters, the
    ``sample_values`` with the lowest hash are used; each task passes on no more. Kinds with fewer than
    ``MIN_SAMPLE`` values give no format, so empty tables give none. What is frequent outside
    the patterns counts as ordinary, whatever it is.
    """
    def run(batches):
        chosen: dict[str, dict[str, int]] = {}
        for batch in batches:
            for value in filter(None, batch.column(0).to_pylist()):
                found = pattern_spans(value)
                values = [(span[1], secret) for span, secret in found]
                values += [(ORDINARY[bool(DIGIT.search(token[0]))], token[0]) for token in free_tokens(value, [span for span, _ in found])]
                for kind, secret in values:
                    of_kind = chosen.setdefault(kind, {})
                    if len(secret) <= SAMPLE_CHARS:
                        of_kind[secret] = zlib.crc32(secret.encode())
                    if len(of_kind) > 20 * sample_values:
                        chosen[kind] = dict(_lowest(of_kind, sample_values))
        rows = [(kind, secret, rank) for kind, values in chosen.items() for secret, rank in _lowest(values, sample_values)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["kind", "value", "rank"])

    values = documents.select(F.col(text).cast("string")).mapInArrow(run, "kind string, value string, rank long").distinct()
    ranked = F.row_number().over(Window.partitionBy("kind").orderBy("rank", "value"))
    samples: dict[str, list[str]] = {}
    for row in values.withColumn("place", ranked).filter(F.col("place") <= sample_values).orderBy("kind", "place").collect():
        samples.setdefault(row.kind, []).append(row.value)
    learned = {kind: learn_format(sample) for kind, sample in samples.items() if len(sample) >= MIN_SAMPLE}
    credentials = {kind: learned.pop(kind) for kind in (ASSIGN, ACCESS, HEX) if kind in learned}
    return SecretFormats(credentials, learned)


def _lowest(values: dict[str, int], n: int) -> list[tuple[str, int]]:
    return heapq.nsmallest(n, values.items(), key=lambda item: (item[1], item[0]))


def find_secrets(documents: DataFrame, formats: SecretFormats, keep: Sequence[str] = ("doc_id",), text: str = "text",
                 min_odds: float = 12.0) -> DataFrame:
    """``spans`` of credentials in every row's whole text, beside its ``keep`` columns.

    A span is (kind, start, end) in characters, end exclusive; they are in order of
    start, then of kind: assign, access, hex, format. The last are tokens outside the others that are
    ``exp(min_odds)`` times likelier as credentials. Null and empty texts have no spans; repeated rows
    get repeated results, and other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(formats)
    kinds = {kind: i for i, kind in enumerate((ASSIGN, ACCESS, HEX, FORMAT))}
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def setup():
        formats = shared.value

        def spans(value: str) -> list[dict]:
            found = [span for span, _ in pattern_spans(value)]
            found += [(token.start(), FORMAT, token.end()) for token in free_tokens(value, found) if formats.odds(token[0]) >= min_odds]
            found.sort(key=lambda span: (span[0], kinds[span[1]]))
            return [{"kind": kind, "start": start, "end": end} for start, kind, end in found]

        return lambda texts: [pa.array([spans(value or "") for value in texts.to_pylist()], shape)]

    return map_texts(documents, text, keep, "spans array<struct<kind: string, start: bigint, end: bigint>>", setup)
