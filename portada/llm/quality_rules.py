"""Quality rules learned from labelled texts, as an ordered list of readable conditions.

Rules reject.  They are learned one after another (sequential covering): a rule grows by the
threshold that best separates the bad texts it covers from the good ones, is pruned on rows held
back from growing, and the texts it covers are removed before the next rule is learned.  The list
becomes one Spark conditional expression, so applying it needs DataFrame functions only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
MOST_CONDITIONS = 4
LEAST_COVERED = 10
LEAST_PRECISION = 0.95
WINDOW_WORDS = 8

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MORE = ["_n_upper", "_n_lines"]

_WHITE = r"[\x20\x09-\x0D]+"


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts over each whole text; null texts count as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in runs of eight that occur twice
    or more), and two counts that only the rules read.  Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    docs = (docs.withColumn("_words", F.array_remove(F.split(text, _WHITE), ""))
            .withColumn("_lines", lines)
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
                "_n_upper": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
                "_n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "_hashes": F.transform("_words", lambda x: F.xxhash64(x))})
            .drop("_lines", "_words"))
    # Equal runs are found by hash; only texts that have any are sorted to place them.
    run = F.when(F.col("n_words") >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW_WORDS)])))
    docs = (docs.withColumn("_runs", run)
            .withColumn("_sorted", F.when(
                F.size(F.array_distinct("_runs")) < F.size("_runs"),
                F.sort_array(F.transform("_runs", lambda x, i: F.struct(x.alias("x"),
                                                                        i.alias("i")))))))
    repeated = F.filter("_sorted", lambda e, i: (
        F.coalesce(F.get("_sorted", i - 1)["x"] == e["x"], F.lit(False))
        | F.coalesce(F.get("_sorted", i + 1)["x"] == e["x"], F.lit(False))))
    places = F.sort_array(F.transform(repeated, lambda e: e["i"]))
    covered = F.aggregate(
        places, F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("total")),
        lambda done, i: F.struct(i.alias("last"), (done["total"] + F.least(
            F.lit(WINDOW_WORDS), i - done["last"])).alias("total")), lambda done: done["total"])
    return (docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_hashes", "_runs", "_sorted"))


def features() -> dict[str, Column]:
    """What the rules may test: shares and means, which do not grow with a text's length."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1)),
        "upper_case": F.col("_n_upper") / F.greatest(F.col("word_chars"), F.lit(1)),
    }


#: A condition is (feature, whether it must be above, threshold); a rule is a list of them.
Rule = list[tuple[str, bool, float]]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    found = np.ones(len(next(iter(values.values()))), bool)
    for name, above, limit in rule:
        found &= values[name] > limit if above else values[name] <= limit
    return found


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until only bad texts are covered."""
    rule: Rule = []
    inside = np.ones(len(bad), bool)
    while len(rule) < MOST_CONDITIONS and (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, choice = 0.0, None
        for name, column in values.items():
            own = column[inside]
            order = np.argsort(own, kind="stable")
            own, hit = own[order], np.cumsum(bad[inside][order])
            cuts = np.flatnonzero(own[1:] > own[:-1])
            for above in (False, True):
                pos = p - hit[cuts] if above else hit[cuts]
                size = len(own) - 1 - cuts if above else cuts + 1
                gain = pos * (np.log2(np.maximum(pos, 1e-9) / size) - np.log2(p / (p + n)))
                if len(gain) and gain.max() > best:
                    cut = cuts[gain.argmax()]
                    best = gain.max()
                    choice = (name, above, float((own[cut] + own[cut + 1]) / 2))
        if choice is None:
            break
        rule.append(choice)
        inside = _covers(rule, values)
    return rule


def _worth(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> float:
    found = _covers(rule, values)
    return ((found & bad).sum() - (found & ~bad).sum()) / max(found.sum(), 1)


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Rules that cover bad texts, in the order in which they were learned.

    Every third row is held back for pruning.  Learning ends when no rule covers ten bad rows of
    both parts together with a precision of 95 %.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    held = np.arange(len(bad)) % 3 == 0
    while (left & ~held & bad).any():
        grown = {k: v[left & ~held] for k, v in values.items()}
        kept = {k: v[left & held] for k, v in values.items()}
        rule = _grow(grown, bad[left & ~held])
        if not rule:
            break
        rule = max((rule[:k] for k in range(len(rule), 0, -1)),
                   key=lambda r: _worth(r, kept, bad[left & held]))
        found = _covers(rule, values) & left
        if (found & bad).sum() < max(LEAST_COVERED, LEAST_PRECISION * found.sum()):
            break
        rules.append(rule)
        left &= ~found
    return rules


def rejects(rules: list[Rule]) -> Column:
    """The rules as one ordered conditional expression over ``with_statistics`` columns."""
    columns = features()
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        test = F.lit(True)
        for name, above, limit in rule:
            test &= columns[name] > limit if above else columns[name] <= limit
        verdict = verdict.when(test, True)
    return verdict.otherwise(False)


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              quality_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules from at most ``sample_rows`` labelled texts, chosen by a hash of their ids.

    Labels of 0 are bad, others good; null labels and ids are left out.  Without both kinds there
    are no rules.  The sample's statistics, a few numbers a row, are collected to the driver.
    """
    sample = (labels.select(F.col(id_col).alias("_id"), F.col(quality_col).alias("_quality"))
              .dropna().orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    rows = (with_statistics(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                            .join(F.broadcast(sample), "_id"), "_text")
            .select("_id", "_quality", *[c.alias(n) for n, c in features().items()]).collect())
    rows.sort(key=lambda r: r["_id"])
    bad = np.array([r["_quality"] == 0 for r in rows], bool)
    if not bad.any() or bad.all():
        return []
    return learn_rules({n: np.array([r[n] for r in rows], float) for n in features()}, bad)


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Add the statistics, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words, or with over 30 % of their words in repeated
    runs; ``kept`` is false for those and for texts that a rule rejects.
    """
    found = with_statistics(docs, text_col)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (found.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~rejects(rules)).drop(*_MORE))
