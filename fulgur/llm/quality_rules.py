"""Quality rules as weak supervision: rules vote, and their accuracies are learnt without labels.

Each rule votes that a text is fit (1) or unfit (0) for training, or abstains. A rule's accuracy is
not known, so it is estimated from how the rules agree over the whole corpus: expectation
maximisation alternates between the posterior quality of every vote pattern and the accuracies
that these posteriors imply. A text is kept by its posterior, so one odd statistic no longer
removes it, while several weak signs together do.

Everything runs as DataFrame expressions. The corpus is read once for its statistics; the
maximisation works on the number of texts per vote pattern, a table of at most ``3 ** rules`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.llm.runs import bound, hash_runs
from fulgur.session import materialize

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rule -> (value, vote unfit above, vote fit at or below); the rule abstains in between. Most rules
#: know one defect and say nothing about texts without it: their silence must not outvote the rule
#: that sees another defect. Only ordinary writing, with few marks among letters and digits, speaks for a text.
RULES = {
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.1, None),
    "marks": ("1 - n_alphanumeric / greatest(word_chars, 1)", 0.12, 0.08),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.15, None),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.3, None),
    "word_length": ("abs(word_chars / greatest(n_words, 1) - 6.5)", 4.0, None),
    "capitals": ("n_capitals / greatest(word_chars, 1)", 0.3, None),
    "exclamations": ("n_exclamations / greatest(n_words, 1)", 0.3, None),
}
MAX_ROUNDS = 50
TOLERANCE = 1e-4
#: Every rule's accuracy before any text is seen, with the weight of this many votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.9, 10.0


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over a whole text; a null text has none of anything.

    ``n_repeat_words`` counts the words inside any run of eight words that occurs twice or more.
    """
    text = F.coalesce(text, F.lit(""))

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return {
        "words": F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != ""),
        "n_symbols": left(f"[^{SYMBOLS}]+"),
        "n_alphanumeric": left(r"[^\p{L}\p{M}\p{N}]+"),
        "n_capitals": left(r"[^\p{Lu}]+"),
        "n_exclamations": left("[^!]+"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside runs of ``window`` words that occur more than once in ``words``.

    Equal runs become neighbours by sorting their hashes with their positions; the positions that
    have an equal neighbour then cover their runs' words, overlaps counted once.
    """
    def positions(runs: Column) -> Column:
        last = F.size(runs) - 1
        same = F.filter(
            runs,
            lambda r, k: ((k > 0) & (F.get(runs, k - 1)["h"] == r["h"])) | ((k < last) & (F.get(runs, k + 1)["h"] == r["h"])),
        )
        return F.sort_array(F.transform(same, lambda r: r["i"]))

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - p, F.lit(window))))
        return F.aggregate(step, F.lit(0), lambda total, n: total + n)

    def sorted_runs(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bound(placed, lambda p: bound(positions(p), covered))

    def count(hashes: Column) -> Column:
        runs = F.filter(hashes, lambda h: h.isNotNull())
        return bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(sorted_runs(r)))

    return hash_runs(F.transform(words, lambda w: F.xxhash64(w)), window, count).cast("long")


def _vote(value: str, unfit_above: float, fit_up_to: float | None) -> Column:
    v = F.expr(value)
    unfit = F.when(v > unfit_above, 0)
    return unfit if fit_up_to is None else unfit.when(v <= fit_up_to, 1)


def learn_accuracies(patterns: DataFrame, rules: list[str]) -> dict[str, float]:
    """Each rule's chance that its vote is right, learnt from how the rules agree.

    ``patterns`` has a column of votes (1, 0 or null) per rule and the number of texts ``n``. Only
    sums over the patterns reach the driver in each round. A rule is at worst a coin toss, so its
    vote never counts for the opposite.
    """
    accuracy = dict.fromkeys(rules, PRIOR_ACCURACY)
    for _ in range(MAX_ROUNDS):
        fit = posterior(accuracy)
        sums = []
        for r in rules:
            sums.append(F.sum(F.col("n") * F.when(F.col(r) == 1, fit).when(F.col(r) == 0, 1 - fit)).alias(f"{r}_right"))
            sums.append(F.sum(F.when(F.col(r).isNotNull(), F.col("n"))).alias(f"{r}_voted"))
        got = patterns.agg(*sums).first()
        learnt = {
            r: max(0.5, ((got[f"{r}_right"] or 0.0) + PRIOR_ACCURACY * PRIOR_VOTES) / ((got[f"{r}_voted"] or 0) + PRIOR_VOTES)) for r in rules
        }
        change = max(abs(accuracy[r] - learnt[r]) for r in rules)
        accuracy = learnt
        if change < TOLERANCE:
            break
    return accuracy


def posterior(accuracy: dict[str, float]) -> Column:
    """Probability that a text with these votes is fit; one half before any vote.

    The rules count as independent given the text's quality, and when they abstain says nothing.
    """
    # As one array literal the numbers stay out of the generated code, which all rounds then share.
    weights = F.array(*[F.lit(math.log(a / (1 - a))) for a in accuracy.values()])
    odds = F.lit(0.0)
    for i, rule in enumerate(accuracy):
        odds = odds + F.coalesce((2 * F.col(rule) - 1) * F.get(weights, F.lit(i)), F.lit(0.0))
    return 1 / (1 + F.exp(-odds))


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20, max_repeated_percent: int = 30, least: float = 0.5
) -> DataFrame:
    """Statistics, votes and posterior quality of every text.

    Returns one row per input row: the id, ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``, ``base_failed`` (too few words, or too many in repeated runs), ``kept`` (not
    ``base_failed``, and ``posterior >= least``), ``posterior`` and the votes. Null and empty texts
    have no words and fail the base. Repeated rows are judged alike and each count as a text. Other
    columns of ``docs`` are ignored.
    """
    counts = text_statistics(F.col("text"))
    statistics = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .withColumns(counts)
        .withColumns({"n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"), "n_repeat_words": repeated_words(F.col("words"))})
        .drop("words", "text"),
        "text_statistics",
    )
    voted = statistics.withColumns({rule: _vote(*test) for rule, test in RULES.items()})
    patterns = materialize(voted.groupBy(*RULES).agg(F.count("*").alias("n")), "vote_patterns")
    accuracy = learn_accuracies(patterns, list(RULES))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return (
        voted.withColumn("posterior", posterior(accuracy))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= least))
        .select(
            F.col("id").alias(id_col),
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            "posterior",
            *[F.col(r).alias(f"vote_{r}") for r in RULES],
        )
    )
