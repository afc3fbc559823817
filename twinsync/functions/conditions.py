"""As-of-date conditions: predicate fragments that follow the date column.

A condition such as ``>= '2025-06-02'`` or ``BETWEEN '2025-06-10' AND
'2025-06-13'`` is Spark SQL text read after the date column: the slice is
``<date_col> <condition>``. A condition is *valid* when that text parses as a
boolean Spark SQL predicate over the date column and every quoted literal in
it is a real date (Spark's own date cast decides). A row belongs to a slice
only when the predicate is true, so rows with a null date never do.

Conditions mostly repeat a few wordings with other dates. Each wording is
analysed once, with its quoted literals taken from a list, and Spark then
evaluates all conditions as rows against the distinct dates of a table. The
driver's part grows with the wordings, not with the conditions. A wording that
has no meaning with one date has none with others, so one text is tried for all
of them. A condition that can't be read either way is a wording of its own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Iterable, Iterator

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType

# Quoted literals inside a condition, e.g. '2025-06-02' or "2025-06-02".
QUOTED_LITERAL = r"""'[^']*'|"[^"]*\""""

# Column that holds the literals of a condition whose wording is shared.
LITERALS = "_condition_literals"

# A date in quotes changes whether a text parses only where it is written with its type, e.g. DATE '2025-06-02'.
PLAIN_DATE = r"\d{4}-\d\d-\d\d"
TYPED_LITERAL = r"(?i)\b(date|time\w*|interval|x)\b"

# Predicates that are analysed or evaluated in one plan.
PREDICATES_PER_PLAN = 50


@dataclass(frozen=True)
class ConditionCheck:
    """Outcome of validating one condition text."""

    text: str | None
    error: str | None
    date_col: str = "as_of_date"

    @property
    def valid(self) -> bool:
        return self.error is None

    @property
    def predicate(self) -> Column | None:
        """Selects the rows of the slice; None if the condition is not valid."""
        return slice_predicate(self.text, self.date_col) if self.valid else None


def as_of_predicate(condition: str, date_col: str = "as_of_date") -> Column:
    """The predicate ``<date_col> <condition>`` as a Column (parsed, not checked)."""
    return F.expr(f"`{date_col}` {condition}")


def slice_predicate(condition: str, date_col: str = "as_of_date") -> Column:
    """True for the rows of a condition's slice; null dates are in none."""
    return F.col(f"`{date_col}`").isNotNull() & as_of_predicate(condition, date_col)


def wording(condition: str) -> tuple[str, list[str]]:
    """A condition with its quoted literals replaced by items of ``LITERALS``, and those literals.

    Escapes and double quotes can change what a literal is, so such a condition is left as it is.
    """
    if "\\" in condition or '"' in condition or LITERALS in condition:
        return condition, []
    numbers = count()
    return (re.sub(QUOTED_LITERAL, lambda _: f"{LITERALS}[{next(numbers)}]", condition),
            [x[1:-1] for x in re.findall(QUOTED_LITERAL, condition)])


def literals_are_dates(condition: Column) -> Column:
    """True when every quoted literal in the condition text casts to a date."""
    literals = F.regexp_extract_all(condition, F.lit(QUOTED_LITERAL), F.lit(0))
    return F.forall(literals, lambda x: F.substring(x, F.lit(2), F.length(x) - 2).try_cast("date").isNotNull())


def _first_line(exc: Exception) -> str:
    text = str(exc).strip().splitlines()
    return text[0][:300] if text else type(exc).__name__


def predicate_types(probe: DataFrame, conditions: Iterable[str], date_col: str) -> dict[str, DataType | str]:
    """The type that each condition has as an expression over ``probe``, or why it has none."""
    types: dict[str, DataType | str] = {}
    parsed: list[tuple[str, Column]] = []
    for text in conditions:
        try:
            parsed.append((text, as_of_predicate(text, date_col)))
        except Exception as exc:
            types[text] = f"does not parse: {_first_line(exc)}"

    def analyze(items: list[tuple[str, Column]]) -> None:
        """Analyze a batch; on failure split it in halves to isolate bad ones."""
        try:
            fields = probe.select(*[p.alias(f"p{i}") for i, (_, p) in enumerate(items)]).schema.fields
            types.update((text, field.dataType) for (text, _), field in zip(items, fields))
        except Exception as exc:
            if len(items) == 1:
                types[items[0][0]] = f"does not evaluate: {_first_line(exc)}"
                return
            mid = len(items) // 2
            analyze(items[:mid])
            analyze(items[mid:])

    for i in range(0, len(parsed), PREDICATES_PER_PLAN):
        analyze(parsed[i : i + PREDICATES_PER_PLAN])
    return types


def by_wording(spark: SparkSession, conditions: Iterable[str], date_col: str,
               date_type: str = "date") -> Iterator[tuple[str, DataType | str, dict[str, list[str]]]]:
    """Conditions grouped by wording: the wording, its type or error, and each condition's literals."""
    groups: dict[str, dict[str, list[str]]] = defaultdict(dict)
    for text in conditions:
        words, literals = wording(text)
        groups[words][text] = literals
    probe = spark.createDataFrame([], f"`{date_col}` {date_type}, {LITERALS} array<string>")
    shared = predicate_types(probe, [w for w, texts in groups.items() if w not in texts], date_col)
    for words, found in shared.items():
        if isinstance(found, BooleanType):
            yield words, found, groups.pop(words)
    dates_only = probe.select(f"`{date_col}`")
    alike = {texts[0]: texts for words, group in groups.items() if not re.search(TYPED_LITERAL, words)
             if (texts := [t for t, literals in group.items() if literals and all(re.fullmatch(PLAIN_DATE, x) for x in literals)])}
    alone = {t: None for group in groups.values() for t in group}
    for text, found in predicate_types(dates_only, alike, date_col).items():
        if not isinstance(found, BooleanType):
            yield text, found, {t: [] for t in alike[text]}
            for t in alike[text]:
                del alone[t]
    for text, found in predicate_types(dates_only, alone, date_col).items():
        yield text, found, {text: []}


def check_conditions(spark: SparkSession, conditions: Iterable[str | None],
                     date_col: str = "as_of_date") -> dict[str | None, ConditionCheck]:
    """Validate distinct condition texts; returns text -> ConditionCheck."""
    texts = list(dict.fromkeys(conditions))
    given = [t for t in texts if t is not None]
    errors: dict[str | None, str | None] = {None: "condition is null"}
    if given:
        dated = dict(spark.createDataFrame([(t,) for t in given], "text string")
                     .select("text", literals_are_dates(F.col("text"))).collect())
        for _, found, group in by_wording(spark, given, date_col):
            for text in group:
                if isinstance(found, str):
                    errors[text] = found
                elif not isinstance(found, BooleanType):
                    errors[text] = "not a boolean predicate"
                else:
                    errors[text] = None if dated.get(text) else "a quoted literal is not a date"
    return {t: ConditionCheck(t, errors[t], date_col) for t in texts}


def any_of(predicates: Iterable[Column]) -> Column:
    """OR of predicates; a row with any true predicate qualifies."""
    return reduce(lambda a, b: a | b, predicates, F.lit(False))


def date_histogram(df: DataFrame, date_col: str = "as_of_date") -> DataFrame:
    """Rows per date value: a tiny aggregate (one row per distinct date).

    Condition row counts are evaluated on this histogram instead of on the
    table, so N conditions cost one column-pruned scan plus N predicates over
    a few thousand rows, not N predicates per table row.
    """
    return df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_rows"))


@dataclass
class DateSlices:
    """Conditions evaluated once over the distinct dates of one table.

    ``counts`` maps each condition text to the table rows in its slice,
    ``dates`` to the dates of the slice. A condition that fails on evaluation
    matches nothing and is explained in ``errors``. For a column with times the
    slices are the ``predicates`` themselves, as no calendar bounds its values.
    """

    date_col: str
    counts: dict
    dates: dict
    errors: dict
    predicates: dict | None = None

    def slice_filter(self, texts: Iterable[str]) -> Column:
        """Predicate selecting the rows of any of the given conditions' slices.

        It is an IN-list of dates, which Parquet scans push down and
        date-partitioned tables prune on. For a column with times it is any of
        the conditions, whose comparisons are pushed down as ranges.
        """
        if self.predicates is not None:
            return any_of(self.predicates[t] for t in dict.fromkeys(texts) if t not in self.errors)
        hit = sorted({d for t in texts for d in self.dates[t]})
        if not hit:
            return F.lit(False)
        return F.col(self.date_col).isin(hit)


def evaluate_slices(spark: SparkSession, df: DataFrame, conditions: Iterable[str],
                    date_col: str = "as_of_date") -> DateSlices:
    """Row counts and dates of the slices that valid conditions make of ``df``.

    One column-pruned aggregate gives rows per distinct date; its result is
    bounded by the calendar, not by the table. The conditions are then rows
    that Spark joins with those dates, so any number of them costs one scan,
    and one more job per ``PREDICATES_PER_PLAN`` wordings. Where that fails,
    halves are tried until the failing conditions stand alone.

    A column with times has no such bound. Its conditions are counted together
    in one pass over the table, and are compared as the column is typed: a day
    given alone means its midnight.
    """
    texts = list(dict.fromkeys(conditions))
    if not isinstance(df.schema[date_col].dataType, DateType):
        return _evaluate_times(df, {t: slice_predicate(t, date_col) for t in texts}, date_col)
    found = DateSlices(date_col, {t: 0 for t in texts}, {t: [] for t in texts}, {})
    held = date_histogram(df.where(F.col(date_col).isNotNull()), date_col).collect() if texts else []
    if not held:
        return found
    days = [row[date_col] for row in held]
    calendar = F.broadcast(spark.createDataFrame(
        [(i, *row) for i, row in enumerate(held)], f"_day int, `{date_col}` date, _rows bigint"))

    def evaluate(items: list[tuple[str, str, list[str]]]) -> None:
        """Find the dates of conditions, given as wording, text and literals."""
        words = {w: i for i, w in enumerate(dict.fromkeys(w for w, _, _ in items))}
        rows = spark.createDataFrame([(i, words[w], literals) for i, (w, _, literals) in enumerate(items)],
                                     f"_condition int, _wording int, {LITERALS} array<string>")
        met = reduce(lambda case, w: case.when(F.col("_wording") == words[w], as_of_predicate(w, date_col)),
                     words, F.when(F.lit(False), F.lit(False)))
        try:
            hits = (rows.crossJoin(calendar).where(met).groupBy("_condition")
                    .agg(F.sum("_rows"), F.collect_list("_day")).collect())
        except PySparkException as exc:
            if len(items) == 1:
                found.errors[items[0][1]] = f"does not evaluate: {_first_line(exc)}"
                return
            evaluate(items[: len(items) // 2])
            evaluate(items[len(items) // 2 :])
            return
        for i, matched, on in hits:
            found.counts[items[i][1]] = matched
            found.dates[items[i][1]] = [days[d] for d in on]

    groups = [(w, group) for w, _, group in by_wording(spark, texts, date_col)]
    for i in range(0, len(groups), PREDICATES_PER_PLAN):
        evaluate([(w, t, literals) for w, group in groups[i : i + PREDICATES_PER_PLAN] for t, literals in group.items()])
    return found


def _evaluate_times(df: DataFrame, predicates: dict[str, Column], date_col: str) -> DateSlices:
    found = DateSlices(date_col, {n: 0 for n in predicates}, {n: [] for n in predicates}, {}, dict(predicates))

    def count(names: list[str]) -> None:
        try:
            row = df.select(date_col).agg(*[F.count_if(predicates[n]).alias(f"c{i}") for i, n in enumerate(names)]).first()
        except PySparkException as exc:
            if len(names) == 1:
                found.errors[names[0]] = f"does not evaluate: {_first_line(exc)}"
                return
            count(names[: len(names) // 2])
            count(names[len(names) // 2 :])
            return
        found.counts.update(zip(names, row))

    if predicates:
        count(list(predicates))
    return found
