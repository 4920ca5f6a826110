"""Lab and nurse charting cleaning into one long event schema.

Every step is a filter or projection, so the whole cleaning fuses into the scan's
code-generated stage without a shuffle. Item filters are written on the raw
columns so Catalyst pushes the ``IN``/``OR`` predicates into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe import spec
from stayframe.functions import values as V
from stayframe.plans.joins import keep_keys

LAB_COLUMNS = (spec.STAY, "labresultoffset", "labname", "labresult")
NURSE_COLUMNS = (
    spec.STAY, "nursingchartoffset", "nursingchartcelltypevallabel",
    "nursingchartcelltypevalname", "nursingchartvalue",
)


def select_lab_columns(lab: DataFrame) -> DataFrame:
    return lab.select(*LAB_COLUMNS)


def rename_lab_columns(lab: DataFrame) -> DataFrame:
    """Lab columns under the common event names; values still raw text."""
    return lab.withColumnsRenamed(spec.LAB_RENAME)


def filter_lab_items(
    lab: DataFrame, items: Sequence[str] = spec.LAB_ITEMS, name_col: str = "labname"
) -> DataFrame:
    """Exact, case-sensitive allow-list of test names."""
    return lab.where(F.col(name_col).isin(*items))


def unify_lab_names(
    lab: DataFrame, renames: Mapping[str, str] = spec.LAB_RENAMES, name_col: str = spec.NAME,
    out_col: str | None = None,
) -> DataFrame:
    """Map alternative test names onto one name (bedside glucose to glucose)."""
    c = F.col(name_col)
    out = c
    for old, new in renames.items():
        out = F.when(c == old, F.lit(new)).otherwise(out)
    return lab.withColumn(out_col or name_col, out)


def clean_numeric_values(events: DataFrame, value_col: str = spec.VALUE) -> DataFrame:
    """Parse the value text leniently; unparsable text becomes null, the row stays."""
    return events.withColumn(value_col, V.parse_number(value_col))


def lab_events(lab: DataFrame, items: Sequence[str] = spec.LAB_ITEMS) -> DataFrame:
    """Selected lab results in the event schema with parsed values."""
    selected = filter_lab_items(select_lab_columns(lab), items)
    events = unify_lab_names(rename_lab_columns(selected))
    return clean_numeric_values(events).select(*spec.EVENT_SCHEMA.fieldNames())


def select_nurse_columns(nurse: DataFrame) -> DataFrame:
    return nurse.select(*NURSE_COLUMNS)


def rename_nurse_columns(nurse: DataFrame) -> DataFrame:
    """Charting columns under the common event names plus the item label."""
    return nurse.withColumnsRenamed(spec.NURSE_RENAME)


def filter_nurse_items(
    nurse: DataFrame,
    labels: Sequence[str] = spec.NURSE_LABELS,
    names: Sequence[str] = spec.NURSE_NAMES,
    label_col: str = "nursingchartcelltypevallabel",
    name_col: str = "nursingchartcelltypevalname",
) -> DataFrame:
    """Rows whose label or name is listed, matched exactly."""
    return nurse.where(F.col(name_col).isin(*names) | F.col(label_col).isin(*labels))


def convert_temperature(
    events: DataFrame, name_col: str = spec.NAME, value_col: str = spec.VALUE,
    fahrenheit_name: str = spec.FAHRENHEIT_NAME,
) -> DataFrame:
    """Fahrenheit readings to Celsius; other rows unchanged."""
    v = F.col(value_col)
    return events.withColumn(
        value_col,
        F.when(F.col(name_col) == fahrenheit_name, V.fahrenheit_to_celsius(v)).otherwise(v),
    )


def unify_nurse_names(
    events: DataFrame, name_col: str = spec.NAME, label_col: str = spec.LABEL,
    out_col: str | None = None,
) -> DataFrame:
    """Ordered renames onto catalogue names.

    (1) the generic name 'Value' takes the row's label; (2-4) the plain renames in
    order; (5) a listed label forces its name over everything before.
    """
    name, label = F.col(name_col), F.col(label_col)
    out = F.when(name == spec.VALUE_NAME, label).otherwise(name)
    for old, new in spec.NURSE_RENAMES:
        out = F.when(out == old, F.lit(new)).otherwise(out)
    for forcing_label, forced in spec.FORCED_LABEL_NAMES:
        out = F.when(label == forcing_label, F.lit(forced)).otherwise(out)
    return events.withColumn(out_col or name_col, out)


def drop_item_label(events: DataFrame, label_col: str = spec.LABEL) -> DataFrame:
    return events.drop(label_col)


def nurse_events_labelled(
    nurse: DataFrame, labels: Sequence[str] = spec.NURSE_LABELS
) -> DataFrame:
    """Selected, parsed, converted and renamed charting rows, label still present."""
    selected = filter_nurse_items(select_nurse_columns(nurse), labels)
    events = clean_numeric_values(rename_nurse_columns(selected))
    # Units are converted while the Fahrenheit name is still there, then renamed.
    return unify_nurse_names(convert_temperature(events))


def nurse_events(nurse: DataFrame, labels: Sequence[str] = spec.NURSE_LABELS) -> DataFrame:
    """Selected charting rows in the event schema."""
    return drop_item_label(nurse_events_labelled(nurse, labels)).select(
        *spec.EVENT_SCHEMA.fieldNames()
    )


def union_events(*logs: DataFrame) -> DataFrame:
    """Stack event logs by column name, repeats kept."""
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out


def restrict_to_cohort(
    events: DataFrame, cohort_keys: DataFrame, stay_col: str = spec.STAY
) -> DataFrame:
    """Events of cohort stays only; repeats and null offsets kept.

    A semi-join that broadcasts the cohort's keys when they are checked small and
    otherwise salts the join, so a stay with a huge share of events is not
    handled by one task.
    """
    spread = [c for c in events.columns if c != stay_col]
    return keep_keys(events, cohort_keys, stay_col, spread)
