"""Cohort selection: age range, one stay per person, categorical and learned codes.

The stay table holds one row per unit stay, so it is small next to the event
logs, but it still grows with the data: nothing here collects it. Shuffles are on
the person key (single-stay rule, with map-side partial aggregation) and on the
diagnosis label (dictionary).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe import spec
from stayframe.functions import values as V
from stayframe.plans.ordering import number_within_groups
from stayframe.plans.joins import lookup
from stayframe.plans.sizing import at_most_rows

DX = "apacheadmissiondx"
# So many labels take a few MB.
FEW_LABELS = 50_000


def select_stay_columns(patients: DataFrame) -> DataFrame:
    """The 13 columns of the stay table."""
    return patients.select(*spec.STAY_COLUMNS)


def select_model_columns(patients: DataFrame) -> DataFrame:
    """The 11 columns handed to the model: the stay columns without discharge year/offset."""
    return patients.select(*spec.MODEL_COLUMNS)


def normalize_age(patients: DataFrame, age_col: str = "age") -> DataFrame:
    """Replace raw age text by its integer: '> 89' is 90, missing or malformed -1."""
    return patients.withColumn(age_col, V.normalize_age(age_col))


def filter_age(
    patients: DataFrame, min_age: int = spec.MIN_AGE, max_age: int = spec.MAX_AGE,
    age_col: str = "age",
) -> DataFrame:
    """Normalize age, then keep the inclusive range [min_age, max_age]."""
    aged = normalize_age(patients, age_col)
    return aged.where(F.col(age_col).between(min_age, max_age))


def stays_per_person(
    patients: DataFrame, person_col: str = spec.PERSON, stay_col: str = spec.STAY
) -> DataFrame:
    """Number of stays of each non-null person."""
    return (
        patients.where(F.col(person_col).isNotNull())
        .groupBy(person_col).agg(F.count(stay_col).alias("n_stays"))
    )


def single_stay_patients(
    patients: DataFrame, person_col: str = spec.PERSON, stay_col: str = spec.STAY
) -> DataFrame:
    """Rows of people with exactly one stay; people with more are dropped entirely.

    People are counted by their key alone, next to one stay key of fixed width, which a
    hash aggregate folds map-side. The keys of single stays then pick the rows.
    """
    single = (
        patients.where(F.col(person_col).isNotNull())
        .groupBy(person_col).agg(F.count(stay_col).alias("_n_stays"), F.max(stay_col).alias(stay_col))
        .where(F.col("_n_stays") == 1).drop("_n_stays")
    )
    return patients.join(single, [person_col, stay_col], "left_semi").select(*patients.columns)


def cohort_stay_ids(cohort: DataFrame, stay_col: str = spec.STAY) -> DataFrame:
    """Distinct stay keys of a cohort."""
    return cohort.select(stay_col).distinct()


def diagnosis_label(c: str | Column = DX) -> Column:
    """Missing diagnoses become the ordinary label 'nodx'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(V.null_if_missing(c), F.lit(spec.NO_DIAGNOSIS))


def diagnosis_dictionary(
    cohort: DataFrame, order: Sequence[str] = (spec.STAY,), label_col: str = DX,
    known: DataFrame | None = None,
) -> DataFrame:
    """Label-to-code table: labels ordered by their first row in ``order`` get 0, 1, ...

    The default order is the stay key; pass the source file position columns to
    code by first appearance in file order. Labels in an earlier dictionary ``known`` are
    left out, and the others get the codes that follow it. Labels are sorted in one task if
    a count shows that they are few.
    """
    first = F.min(order[0] if len(order) == 1 else F.struct(*order)).alias("_first")
    labels = cohort.groupBy(diagnosis_label(label_col).alias("label")).agg(first)
    start = 0
    if known is not None:
        labels = labels.join(known, "label", "left_anti")
        start = known.agg(F.coalesce(F.max("code") + 1, F.lit(0))).first()[0]
    if at_most_rows(labels, FEW_LABELS):
        numbered = labels.withColumn("_pos", F.row_number().over(Window.orderBy("_first")))
    else:
        numbered = number_within_groups(labels, [], [F.col("_first")], out_col="_pos")
    return numbered.select("label", (F.col("_pos") - 1 + start).cast("int").alias("code"))


def apply_dictionary(
    patients: DataFrame, dictionary: DataFrame, label_col: str = DX,
    stay_col: str = spec.STAY,
) -> DataFrame:
    """Replace the diagnosis by its code (null when the label is not in the dictionary).

    The dictionary has one row per distinct label. It is broadcast when its rows
    and bytes are checked small. Otherwise the join is salted by stay, because labels
    are heavily skewed and one label may carry a large share of the stays.
    """
    labelled = patients.withColumn("_label", diagnosis_label(label_col))
    table = dictionary.withColumnRenamed("label", "_label")
    joined = lookup(labelled, table, "_label", [stay_col], "left")
    return joined.withColumn(label_col, F.col("code")).drop("_label", "code")


def encode_categories(patients: DataFrame) -> DataFrame:
    """Fixed codes for gender, ethnicity and both discharge statuses."""
    return patients.withColumns({
        "gender": V.encode_gender("gender"),
        "ethnicity": V.encode_ethnicity("ethnicity"),
        "hospitaldischargestatus": V.encode_status("hospitaldischargestatus"),
        "unitdischargestatus": V.encode_status("unitdischargestatus"),
    })


def eligible_stays(
    patients: DataFrame, min_age: int = spec.MIN_AGE, max_age: int = spec.MAX_AGE
) -> DataFrame:
    """Adult stays of people with exactly one adult stay (raw columns, integer age)."""
    return single_stay_patients(filter_age(patients, min_age, max_age))


def build_cohort(
    patients: DataFrame,
    min_age: int = spec.MIN_AGE,
    max_age: int = spec.MAX_AGE,
    order: Sequence[str] = (spec.STAY,),
    materialize: Callable[[DataFrame], DataFrame] | None = None,
    dictionary_of: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The 13-column coded stay table of the cohort and its diagnosis dictionary.

    ``patients`` must carry the stay columns, ``uniquepid`` and any ``order``
    columns. Take :func:`select_model_columns` of the first result for the
    model statics. ``materialize`` (for instance a checkpoint) is applied to the
    eligible stays and the result. Each is read by several branches of the plans
    downstream, so storing it computes it once. ``dictionary_of`` gets the eligible stays and
    returns their dictionary, by default a new one.
    """
    keep = materialize or (lambda df: df)
    eligible = keep(eligible_stays(patients, min_age, max_age))
    dictionary = dictionary_of(eligible) if dictionary_of else diagnosis_dictionary(eligible, order)
    coded = apply_dictionary(encode_categories(eligible), dictionary)
    stays = coded.select(
        *[F.col(c).cast(spec.MODEL_TYPES[c]).alias(c) for c in spec.STAY_COLUMNS]
    )
    return keep(stays), dictionary
