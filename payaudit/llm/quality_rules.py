"""Decision lists for text quality, learned from labelled statistics.

Sequential covering: a rule is a conjunction of thresholds on text statistics
that marks bad text. It is grown one condition at a time on one part of the
labelled rows and cut back on the other part; the rows it covers are set aside
and the next rule is sought. The finished list is an ordered Spark conditional
expression. Spark counts the labelled rows in every step; only these counts
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payaudit.llm.samples import hash_share, labelled_sample
from payaudit.llm.text_statistics import with_text_statistics
from payaudit.sources.workspace import new_work_folder

#: Labelled texts learned from, for each label.
SAMPLE_TEXTS = 10_000
#: Thresholds tried for each feature and label lie at these shares of its rows.
QUANTILES = [i / 20 for i in range(21)]
MAX_RULES = 8
MAX_CONDITIONS = 3
#: A rule must be right this often on the rows it is cut back on, and cover
#: this share of all bad rows there.
MIN_PRECISION = 0.9
MIN_COVER = 0.01
GROW_SHARE = 2 / 3


def features(stats: str = "stats") -> dict[str, Column]:
    """The statistics that rules speak of, as rates that do not grow with a text."""
    s = F.col(stats)
    words = F.greatest(s["n_words"], F.lit(1))
    return {
        "symbols_per_word": s["n_symbols"] / words,
        "marks_per_word": s["n_marks"] / words,
        "chars_per_word": s["word_chars"] / words,
        "upper_share": s["n_upper"] / F.greatest(s["word_chars"], F.lit(1)),
        "repeated_share": s["n_repeat_words"] / words,
        "distinct_share": s["n_distinct_words"] / words,
        "copied_line_share": s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


def all_hold(conditions: list[Condition], values: dict[str, Column]) -> Column:
    return reduce(Column.__and__, [c.holds(values) for c in conditions], F.lit(True))


@dataclass
class DecisionList:
    """Ordered rules; a text that any of them covers is bad, the others are good."""

    rules: list[list[Condition]] = field(default_factory=list)

    def verdict(self, stats: str = "stats") -> Column:
        """False for the texts that the list marks as bad, else true."""
        return self.rule_number(stats).isNull()

    def rule_number(self, stats: str = "stats") -> Column:
        """The first rule (from 1) that covers the text, or null."""
        number = F.lit(None).cast("int")
        for i, rule in reversed(list(enumerate(self.rules, 1))):
            number = F.when(all_hold(rule, features(stats)), i).otherwise(number)
        return number

    def __str__(self) -> str:
        return "\n".join(" and ".join(map(str, rule)) for rule in self.rules)


def learn_decision_list(
    labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id"
) -> DecisionList:
    """Learn which texts are labelled 0 (bad) rather than 1 (good).

    Fitted on a bounded sample of about ``SAMPLE_TEXTS`` whole texts a label.
    Rows with a null text or label teach nothing. Without bad rows, or when no
    rule is precise enough, the list is empty and calls every text good.
    """
    usable = labelled.select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")
    ).filter(F.col("text").isNotNull() & F.col("label").isin(0, 1))
    sample = with_text_statistics(labelled_sample(usable, "label", "key", SAMPLE_TEXTS))
    folder = new_work_folder(labelled.sparkSession, "quality-rules")
    # Written first, so that a text is counted once and not for each feature.
    sample.select("key", "label", "stats").write.parquet(folder)
    rows = labelled.sparkSession.read.parquet(folder).select(
        (F.col("label") == 0).alias("bad"),
        (hash_share(F.col("key"), seed=2) < GROW_SHARE).alias("grow"),
        *[value.alias(name) for name, value in features().items()],
    )
    # A few thousand narrow rows: one task counts them sooner than many.
    rows = rows.coalesce(1).cache()
    try:
        return cover(rows, thresholds(rows))
    finally:
        rows.unpersist()


def thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Values to compare each feature with: quantiles of either label's rows."""
    names = list(features())
    found = rows.groupBy("bad").agg(*[F.percentile_approx(n, QUANTILES).alias(n) for n in names]).collect()
    return {n: sorted({value for row in found for value in row[n]}) for n in names}


def cover(rows: DataFrame, cuts: dict[str, list[float]]) -> DecisionList:
    """Sequential covering of the bad rows."""
    values = {name: F.col(name) for name in cuts}
    learned = DecisionList()
    total = rows.filter(~F.col("grow") & F.col("bad")).count()
    while len(learned.rules) < MAX_RULES:
        covered = [all_hold(rule, values) for rule in learned.rules]
        left = rows.filter(~reduce(Column.__or__, covered, F.lit(False)))
        rule = prune(left.filter(~F.col("grow")), grow(left.filter("grow"), cuts, values), values, total)
        if not rule:
            break
        learned.rules.append(rule)
    return learned


def grow(rows: DataFrame, cuts: dict[str, list[float]], values: dict[str, Column]) -> list[Condition]:
    """Add the condition with the highest information gain until only bad rows are left."""
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS:
        bad, good, options = count_options(rows.filter(all_hold(rule, values)), cuts)
        if not bad or not good:
            break
        before = log2(bad / (bad + good))
        gain, best = max(
            ((p * (log2(p / (p + n)) - before), condition) for condition, p, n in options if p),
            key=lambda option: option[0],
            default=(0.0, None),
        )
        if best is None or gain <= 1e-9:
            break
        rule.append(best)
    return rule


def count_options(
    rows: DataFrame, cuts: dict[str, list[float]]
) -> tuple[int, int, list[tuple[Condition, int, int]]]:
    """Bad and good rows in all, and for every condition those that meet it."""
    slots = [
        # As one SQL text: hundreds of single column calls would take longer than the count.
        F.expr(
            f"struct('{name}' AS feature, size(filter(array({', '.join(f'{float(cut)!r}D' for cut in at)}), "
            f"cut -> {name} > cut)) AS slot)"
        )
        for name, at in cuts.items()
        if at
    ]
    if not slots:
        return 0, 0, []
    counts = (
        rows.select("bad", F.explode(F.array(*slots)).alias("s"))
        .groupBy("s.feature", "s.slot")
        .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
        .collect()
    )
    held = {(row["feature"], row["slot"]): (row["bad"], row["good"]) for row in counts}
    totals, options = (0, 0), []
    for name, at in cuts.items():
        by_slot = [held.get((name, slot), (0, 0)) for slot in range(len(at) + 1)]
        totals = tuple(map(sum, zip(*by_slot)))
        below = (0, 0)
        for cut, here in zip(at, by_slot):
            below = (below[0] + here[0], below[1] + here[1])
            options.append((Condition(name, False, cut), *below))
            options.append((Condition(name, True, cut), totals[0] - below[0], totals[1] - below[1]))
    return *totals, options


def prune(
    rows: DataFrame, rule: list[Condition], values: dict[str, Column], total: int
) -> list[Condition]:
    """The beginning of the rule that does best on fresh rows, or nothing."""
    if not rule:
        return []
    starts = [rule[: i + 1] for i in range(len(rule))]
    counts = rows.agg(
        *[F.count_if(all_hold(s, values) & F.col("bad")).alias(f"bad{i}") for i, s in enumerate(starts)],
        *[F.count_if(all_hold(s, values) & ~F.col("bad")).alias(f"good{i}") for i, s in enumerate(starts)],
    ).first()
    scored = [(counts[f"bad{i}"], counts[f"good{i}"], s) for i, s in enumerate(starts)]
    bad, good, best = max(scored, key=lambda x: (x[0] - x[1]) / max(x[0] + x[1], 1))
    precise = bad >= max(1, MIN_COVER * total) and bad >= MIN_PRECISION * (bad + good)
    return best if precise else []
