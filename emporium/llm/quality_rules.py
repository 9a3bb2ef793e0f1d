"""Learned quality rules: an ordered list of readable threshold conditions.

`document_statistics` measures every text once.  `learn_decision_list` learns
from labelled measurements by sequential covering: it grows a conjunction of
thresholds that separates poor documents from good ones, prunes it on rows
held back for that, keeps it if it is precise, removes the rows it covers and
starts again.  `verdict` turns the list into one Spark conditional expression,
so that scoring is plain column arithmetic.

Nulls and odd input: a null text counts as a text without words; a text
without words has ratio 0 everywhere; a null label is ignored; repeated rows
are measured one by one; without labelled rows of both kinds the list is
empty and every document is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import bounded_sample
from emporium.llm.text_blocks import RangeHasher, TextBlock, merged, per_text, scrambled, text_blocks, word_ranges

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks",
)
FEATURES = {
    "words": "cast(n_words AS double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}
MAX_LABELLED = 20_000


def _byte_set(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.int8)
    table[list(chars)] = 1
    return table


_SYMBOLS = _byte_set(b"#*$%&|<>")
_CAPITALS = _byte_set(bytes(range(65, 91)))
_MARKS = _byte_set(b"!?:;=~^_@/\\{}[]()\"")
_CHARACTERS = np.array([0 if 128 <= b < 192 or b in b"\t\n\x0b\x0c\r " else 1 for b in range(256)], np.int8)


def _repeats(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its owner has it more than once, and whether this is one of the copies after the first."""
    mixed = scrambled(keys + owners.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    order = np.argsort(mixed)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = mixed[order][1:] == mixed[order][:-1]
    repeated, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    repeated[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return repeated, later


def _measure(block: TextBlock) -> dict[str, np.ndarray]:
    data, bounds = block.data, block.bounds
    start, end, words = word_ranges(block)
    hasher = RangeHasher(data)
    count = {"n_words": np.diff(words)}
    for name, table in (
        ("word_chars", _CHARACTERS), ("n_symbols", _SYMBOLS), ("n_capitals", _CAPITALS), ("n_marks", _MARKS),
    ):
        count[name] = per_text(table[data], bounds)

    text_of_word = np.repeat(np.arange(block.n_texts), np.diff(words))
    in_window = np.zeros(len(start), bool)
    if len(start) > 2:
        word = hasher.of(start, end)
        window = scrambled(word[:-2] + scrambled(word[1:-1] + scrambled(word[2:])))
        whole = np.flatnonzero(text_of_word[:-2] == text_of_word[2:])
        repeated, _ = _repeats(window[whole], text_of_word[whole])
        for shift in range(3):
            in_window[whole[repeated] + shift] = True
    count["n_repeat_words"] = per_text(in_window, words)

    breaks = np.flatnonzero(data == 10)
    line_start = merged(len(data), bounds[:-1], breaks + 1)
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start, len(data))[1:]
    line_end = np.where(data[line_end - 1] == 10, line_end - 1, line_end)
    with_word = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[with_word], line_end[with_word]
    text_of_line = np.searchsorted(bounds, line_start, "right") - 1
    _, later = _repeats(hasher.of(line_start, line_end), text_of_line)
    lines = np.searchsorted(text_of_line, np.arange(block.n_texts + 1))
    return count | {"n_dup_lines": per_text(later, lines), "n_lines": np.diff(lines)}


def document_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of `COUNTS` for every document, measured over its whole text.

    `word_chars` are the characters in words, `n_symbols` those of `#*$%&|<>`,
    `n_dup_lines` lines with a word that equal an earlier line, and
    `n_repeat_words` words inside a three-word window that the text holds at
    least twice.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                count = _measure(block)
                ids = batch.column(0).slice(block.first, block.n_texts)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(count[name].astype(np.int64)) for name in COUNTS)], [id_column, *COUNTS]
                )

    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, " + ", ".join(f"{name} bigint" for name in COUNTS)
    return documents.select(id_column, text_column).mapInArrow(measure, schema)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    kept = np.ones(len(next(iter(values.values()))), bool)
    for c in rule:
        kept &= (values[c.feature] > c.threshold) == c.above
    return kept


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, cuts: dict[str, np.ndarray], max_conditions: int) -> Rule:
    """Add the condition with the best information gain until no good row is covered."""
    rule: Rule = ()
    rows = np.ones(len(poor), bool)
    while len(rule) < max_conditions and (~poor[rows]).any():
        before = np.log2(poor[rows].mean())
        best, best_gain = None, 1e-9
        for feature, thresholds in cuts.items():
            column, target = values[feature][rows], poor[rows]
            slot = np.searchsorted(thresholds, column)
            hits = np.cumsum(np.bincount(slot[target], minlength=len(thresholds) + 1))[:-1]
            every = np.cumsum(np.bincount(slot, minlength=len(thresholds) + 1))[:-1]
            for above, p, n in ((False, hits, every), (True, target.sum() - hits, len(target) - every)):
                gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / np.maximum(n, 1)) - before), 0)
                k = int(gain.argmax()) if len(gain) else 0
                if len(gain) and gain[k] > best_gain:
                    best, best_gain = Condition(feature, above, float(thresholds[k])), gain[k]
        if best is None:
            break
        rule += (best,)
        rows &= _covered((best,), values)
    return rule


def learn_decision_list(
    values: dict[str, np.ndarray],
    poor: np.ndarray,
    min_precision: float = 0.9,
    min_covered: int = 5,
    max_rules: int = 12,
    max_conditions: int = 4,
) -> list[Rule]:
    """Rules that recognise poor rows, most useful first.

    Every third row only prunes and judges rules; `min_precision` holds there
    and on the rows the rule grew from.
    """
    judge = np.arange(len(poor)) % 3 == 2
    cuts = {name: np.unique(np.quantile(v, np.linspace(0, 1, 65)[:-1])) for name, v in values.items()} if len(poor) else {}
    left, rules = np.ones(len(poor), bool), []

    def precision(rule: Rule, rows: np.ndarray) -> float:
        hit = _covered(rule, values) & rows
        return (poor[hit].sum() + 1) / (hit.sum() + 2)

    while len(rules) < max_rules and (poor & left & ~judge).sum() >= min_covered:
        grown = left & ~judge
        rule = _grow({k: v[grown] for k, v in values.items()}, poor[grown], cuts, max_conditions)
        while len(rule) > 1 and precision(rule[:-1], left & judge) >= precision(rule, left & judge):
            rule = rule[:-1]
        hit = _covered(rule, values) & left
        if not rule or hit.sum() < min_covered or poor[hit].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether a row of `FEATURES` is good: false under the first rule that covers it."""
    decision = F.lit(True)
    for rule in reversed(rules):
        condition = F.lit(True)
        for c in rule:
            side = F.col(c.feature) > c.threshold if c.above else F.col(c.feature) <= c.threshold
            condition = condition & side
        decision = F.when(condition, F.lit(False)).otherwise(decision)
    return decision


def labelled_sample(features: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """`FEATURES` of at most `max_labelled` labelled documents, and which are poor; `labels` has (doc_id, good)."""
    good = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").groupBy("doc_id").agg(F.min("good").alias("good"))
    chosen = bounded_sample(good, "doc_id", max_labelled)
    rows = features.join(F.broadcast(chosen), "doc_id").select("doc_id", "good", *FEATURES).toPandas()
    rows = rows.sort_values(["doc_id", *FEATURES])
    return {name: rows[name].to_numpy(float) for name in FEATURES}, rows["good"].to_numpy(float) == 0


def judge_documents(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """`statistics` with `FEATURES`, `rules_passed` and the learned rules' text in `rules`."""
    features = statistics.withColumns({name: F.expr(formula) for name, formula in FEATURES.items()})
    rules = learn_decision_list(*labelled_sample(features, labels))
    text = "; ".join(" and ".join(map(str, rule)) for rule in rules)
    return features.withColumns({"rules_passed": verdict(rules), "rules": F.lit(text)})
