"""Find personal data by weak supervision, with DataFrame functions alone.

Broad patterns propose candidate spans. Regex, gazetteer, checksum and context labelers vote on each
one, expectation-maximisation over all the votes estimates how reliable each labeler is, and a
classifier trained on the result accepts or rejects the span. The texts are searched once; after
that only the candidates move.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_replace,
    replace,
    right,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from deedlens.llm.personal_data_kinds import (
    NON_PERSONAL_CUES,
    PersonalDataKind,
    standard_kinds,
)
from deedlens.llm.rows import ROW_KEY, join_on_row_key, row_key, join_findings
from deedlens.llm.text import null_to_empty, index_array
from deedlens.llm.weak_supervision import fit_classifier
from deedlens.operators.columns import with_columns_evaluated_once
from deedlens.runtime import store

LABELERS = ("regex", "gazetteer", "checksum", "context")
CONTEXT_CHARS = 40

_MARK, _STAND_IN = "\x00", "\x01"


def find_personal_data(
    docs: DataFrame, kinds: Sequence[PersonalDataKind] | None = None
) -> DataFrame:
    """One row per input row: ``doc_id`` and its ``spans``, ordered as ``kinds``, then by start.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the classifier's
    ``probability``, and whether its form has ``proven`` it. Proven spans always stay. Another one
    stays if its probability is above a half and no other span contains it.

    A null or empty text has no spans. Each row is searched whole, whether or not its id is null or
    repeated; rows that repeat both id and text vote once. Other columns are ignored, and an empty
    table gives an empty result.
    """
    proven = col("proof").isNotNull()
    spans = _accepted_spans(docs, kinds).filter(proven | (col("end") > col("reached")))
    span = struct("kind", "start", "end", "probability", proven.alias("proven"))
    ordered = sort_array(collect_list(struct("kind_no", span.alias("span"))))["span"]
    found = spans.groupBy(*ROW_KEY).agg(ordered.alias("spans"))
    every_row = join_on_row_key(docs.select(row_key()), found)
    return every_row.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame, kinds: Sequence[PersonalDataKind] | None = None
) -> DataFrame:
    """All rows and columns of ``docs``, with each span replaced by its kind, as in ``[email]``.

    The spans are those of :func:`find_personal_data`; one inside another leaves no mark of its own.
    """
    outermost = _accepted_spans(docs, kinds).filter(col("end") > col("reached"))
    cuts = sort_array(collect_list(struct("reached", "start", "kind")))
    found = outermost.groupBy(*ROW_KEY).agg(
        cuts.alias("cuts"), F.max("end").alias("last_end")
    )

    def between(start: Column, end: Column) -> Column:
        length = greatest(end - start, lit(0))
        return concat_ws(
            "", F.slice("chars", start.cast("int") + 1, length.cast("int"))
        )

    def up_to_mark(cut: Column) -> Column:
        return concat(
            between(cut["reached"], cut["start"]), lit("["), cut["kind"], lit("]")
        )

    is_clean = col("cuts").isNull()
    text = col("row.text")
    rest = between(col("last_end"), size("chars"))
    redacted = concat_ws("", transform("cuts", up_to_mark), rest)
    row = col("row").withField("text", when(is_clean, text).otherwise(redacted))
    split = join_findings(docs, found).withColumn(
        "chars", when(~is_clean, F.split(text, ""))
    )
    return split.select(inline(array(row)))


def vote_on_candidates(docs: DataFrame, kinds: Sequence[PersonalDataKind]) -> DataFrame:
    """One row per candidate span, with each labeler's vote: 1 for, -1 against and 0 for none."""

    def by_kind(rule: Callable[[PersonalDataKind], Column | None]) -> Column:
        rules = [
            when(col("kind_no") == no, rule(kind)) for no, kind in enumerate(kinds)
        ]
        return coalesce(*rules).cast("boolean")

    verdicts = {
        "regex": by_kind(lambda kind: kind.regex),
        "gazetteer": by_kind(lambda kind: kind.gazetteer),
        "checksum": by_kind(lambda kind: kind.checksum),
        "context": when(by_kind(lambda kind: _follows_cue(kind.cues)), True).when(
            _follows_cue(NON_PERSONAL_CUES), False
        ),
    }
    votes = [
        coalesce(2 * verdicts[name].cast("int") - 1, lit(0)).alias(name)
        for name in LABELERS
    ]
    voted = _extract_candidates(docs, kinds).select(
        *ROW_KEY,
        "kind_no",
        "match_no",
        "gap_chars",
        F.length("match").alias("chars"),
        *votes,
        by_kind(lambda kind: kind.proof).alias("proof"),
        col("before").rlike(r"""[:=] ?["']?\z""").alias("assigned"),
    )
    earlier_matches = Window.partitionBy(*ROW_KEY, "kind_no").orderBy("match_no")
    return (
        voted.repartition("row_hash")
        .distinct()
        .withColumn("end", F.sum(col("gap_chars") + col("chars")).over(earlier_matches))
        .withColumn("start", col("end") - col("chars"))
        .drop("match_no", "gap_chars", "chars")
    )


def _accepted_spans(
    docs: DataFrame, kinds: Sequence[PersonalDataKind] | None
) -> DataFrame:
    """The spans that are proven or probable, with how far those before them have ``reached``."""
    kinds = kinds or standard_kinds()
    voted = store(vote_on_candidates(docs, kinds), "personal_data_votes")
    shapes = [col("assigned"), col("end") - col("start") >= 20]
    classifier = fit_classifier(voted, LABELERS, shapes)
    in_text_order = Window.partitionBy(*ROW_KEY).orderBy(
        "start", desc("end"), "kind_no"
    )
    reached = F.max("end").over(
        in_text_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        voted.withColumn("probability", classifier.probability)
        .filter(coalesce("proof", col("probability") > 0.5))
        .withColumn("reached", coalesce(reached, lit(0)))
        .withColumn("kind", lit([kind.name for kind in kinds])[col("kind_no")])
    )


def _extract_candidates(
    docs: DataFrame, kinds: Sequence[PersonalDataKind]
) -> DataFrame:
    """Each ``match`` with the text ``before`` it, back to the last match of its kind at most.

    Regex functions report no positions. So the matches are marked, and the text is split at the
    marks into gaps and matches by turns; a running sum of their lengths gives the positions.
    """
    text = col("text")
    parts = col("parts")
    match_no = col("match_no")
    unmarked = replace(null_to_empty("text"), lit(_MARK), lit(_STAND_IN))
    flags = {kind.needs: f"has_{number}" for number, kind in enumerate(kinds)}
    texts = with_columns_evaluated_once(
        docs.select(*row_key(), unmarked.alias("text")),
        {flag: text.rlike(needs) for needs, flag in flags.items()},
    )

    def gaps_and_matches(kind: PersonalDataKind) -> Column:
        marked = regexp_replace(text, kind.pattern, f"{_MARK}$0{_MARK}")
        return when(col(flags[kind.needs]), F.split(marked, _MARK))

    per_kind = posexplode(array(*map(gaps_and_matches, kinds))).alias(
        "kind_no", "parts"
    )
    matches = texts.select(*ROW_KEY, per_kind).withColumn(
        "match_no", explode(index_array(shiftright(size(parts), 1)))
    )
    gap = parts[2 * match_no]
    own = {
        "match": parts[2 * match_no + 1],
        "gap_chars": F.length(gap),
        "before": right(gap, lit(CONTEXT_CHARS)),
    }
    return with_columns_evaluated_once(matches, own).drop("parts")


def _follows_cue(cues: str) -> Column:
    """Whether a cue stands right before the match, or with only a linking word in between."""
    link = r"(?:[\W_]{1,4}(?:address|at|is|me|no|number|on|to|us)){0,2}"
    return col("before").rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues}){link}[^\p{{L}}\p{{N}}]{{1,5}}\z"
    )
