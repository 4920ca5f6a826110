"""Catalogue of the clinical preset: schemas, variables, codes, normal values and bounds.

Every operator takes its column names as arguments; this module only holds the
defaults of the intensive-care preset so that the jobs agree on one vocabulary.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

STAY = "patientunitstayid"
PERSON = "uniquepid"
OFFSET = "itemoffset"
NAME = "itemname"
LABEL = "itemlabel"
VALUE = "itemvalue"
BIN = "bin"

# Text that the stay source uses for a missing value (compared exactly, after
# the empty string); pandas' CSV reader treats the same tokens as missing.
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA",
)

# Label that stands for a missing admission diagnosis before coding.
NO_DIAGNOSIS = "nodx"

# Raw age text for patients older than 89, and the number it stands for.
AGE_OVER_89_TEXT = "> 89"
AGE_OVER_89 = 90
AGE_MISSING = -1
MIN_AGE = 18
MAX_AGE = 89

# Integer codes of the fixed categorical encoders; unlisted text takes the default.
GENDER_CODES = {"Female": 1, "Male": 2}
GENDER_DEFAULT = 0
ETHNICITY_CODES = {
    "Asian": 1, "African American": 2, "Caucasian": 3, "Hispanic": 4, "Native American": 5,
}
ETHNICITY_DEFAULT = 0
STATUS_CODES = {"Alive": 0, "Expired": 1}
STATUS_DEFAULT = 2

# Lab tests kept, and the rename that merges bedside and laboratory glucose.
LAB_ITEMS = ("bedside glucose", "glucose", "pH", "FiO2")
LAB_RENAMES = {"bedside glucose": "glucose"}

# Nurse charting rows are kept when the label or the name is listed.
NURSE_LABELS = (
    "Glasgow coma score", "Heart Rate", "O2 Saturation", "Respiratory Rate",
    "MAP (mmHg)", "Arterial Line MAP (mmHg)",
)
NURSE_NAMES = (
    "Non-Invasive BP Systolic", "Invasive BP Systolic", "Non-Invasive BP Diastolic",
    "Invasive BP Diastolic", "Temperature (C)", "Temperature (F)",
)
FAHRENHEIT_NAME = "Temperature (F)"
# Name that takes the row's label, the plain renames applied in order, and the
# label that forces a name whatever came before.
VALUE_NAME = "Value"
NURSE_RENAMES = (
    ("Non-Invasive BP Systolic", "Invasive BP Systolic"),
    ("Non-Invasive BP Diastolic", "Invasive BP Diastolic"),
    ("Temperature (F)", "Temperature (C)"),
)
FORCED_LABEL_NAMES = (("Arterial Line MAP (mmHg)", "MAP (mmHg)"),)

# The 14 time-varying variables, in catalogue order, as event names.
VARIABLES = (
    "glucose", "Invasive BP Diastolic", "Invasive BP Systolic", "O2 Saturation",
    "Respiratory Rate", "Motor", "Eyes", "MAP (mmHg)", "Heart Rate", "GCS Total",
    "Verbal", "pH", "FiO2", "Temperature (C)",
)
NURSE_VARIABLES = tuple(v for v in VARIABLES if v not in ("glucose", "pH", "FiO2"))


def column_name(event_name: str) -> str:
    """Column for an event name: lower case, runs of other characters made one underscore."""
    return re.sub(r"[^a-z0-9]+", "_", event_name.lower()).strip("_")


VARIABLE_COLUMNS = tuple(column_name(v) for v in VARIABLES)
NURSE_VARIABLE_COLUMNS = tuple(column_name(v) for v in NURSE_VARIABLES)

# Normal values that fill gaps (fio2 keeps its fraction although readings are percentages).
NORMAL_VALUES = {
    "eyes": 4.0, "gcs_total": 15.0, "heart_rate": 86.0, "motor": 6.0,
    "invasive_bp_diastolic": 56.0, "invasive_bp_systolic": 118.0, "o2_saturation": 98.0,
    "respiratory_rate": 19.0, "verbal": 5.0, "glucose": 128.0, "admissionweight": 81.0,
    "temperature_c": 36.0, "admissionheight": 170.0, "map_mmhg": 77.0, "ph": 7.4,
    "fio2": 0.21,
}

# Inclusive plausible ranges that values are clamped to.
BOUNDS = {
    "eyes": (0.0, 5.0), "gcs_total": (2.0, 16.0), "heart_rate": (0.0, 350.0),
    "motor": (0.0, 6.0), "invasive_bp_diastolic": (0.0, 375.0),
    "invasive_bp_systolic": (0.0, 375.0), "map_mmhg": (14.0, 330.0), "verbal": (1.0, 5.0),
    "admissionheight": (100.0, 240.0), "admissionweight": (30.0, 250.0),
    "glucose": (33.0, 1200.0), "ph": (6.3, 10.0), "fio2": (15.0, 110.0),
    "o2_saturation": (0.0, 100.0), "respiratory_rate": (0.0, 100.0),
    "temperature_c": (26.0, 45.0),
}

# Width of a bin in offset units (minutes) and the accepted series lengths, in bins.
BIN_WIDTH = 60
MIN_BINS = 15
MAX_BINS = 200

IMPUTE_STRATEGIES = ("zero", "forward", "back", "normal")

# Columns of the stay table and of the model statics.
STAY_COLUMNS = (
    STAY, "gender", "age", "ethnicity", "apacheadmissiondx", "hospitaldischargeyear",
    "hospitaldischargeoffset", "admissionheight", "hospitaladmitoffset", "admissionweight",
    "hospitaldischargestatus", "unitdischargeoffset", "unitdischargestatus",
)
MODEL_COLUMNS = (
    STAY, "gender", "age", "ethnicity", "apacheadmissiondx", "admissionheight",
    "hospitaladmitoffset", "admissionweight", "hospitaldischargestatus",
    "unitdischargeoffset", "unitdischargestatus",
)
STATIC_COLUMNS = MODEL_COLUMNS[1:]

PATIENT_SCHEMA = T.StructType([
    T.StructField(STAY, T.LongType()),
    T.StructField(PERSON, T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("ethnicity", T.StringType()),
    T.StructField("apacheadmissiondx", T.StringType()),
    T.StructField("hospitaldischargeyear", T.IntegerType()),
    T.StructField("hospitaldischargeoffset", T.LongType()),
    T.StructField("admissionheight", T.DoubleType()),
    T.StructField("hospitaladmitoffset", T.LongType()),
    T.StructField("admissionweight", T.DoubleType()),
    T.StructField("hospitaldischargestatus", T.StringType()),
    T.StructField("unitdischargeoffset", T.LongType()),
    T.StructField("unitdischargestatus", T.StringType()),
])

LAB_SCHEMA = T.StructType([
    T.StructField(STAY, T.LongType()),
    T.StructField("labresultoffset", T.LongType()),
    T.StructField("labname", T.StringType()),
    T.StructField("labresult", T.StringType()),
])

NURSE_SCHEMA = T.StructType([
    T.StructField(STAY, T.LongType()),
    T.StructField("nursingchartoffset", T.LongType()),
    T.StructField("nursingchartcelltypevallabel", T.StringType()),
    T.StructField("nursingchartcelltypevalname", T.StringType()),
    T.StructField("nursingchartvalue", T.StringType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField(STAY, T.LongType()),
    T.StructField(OFFSET, T.LongType()),
    T.StructField(NAME, T.StringType()),
    T.StructField(VALUE, T.DoubleType()),
])

LAB_RENAME = {"labresultoffset": OFFSET, "labname": NAME, "labresult": VALUE}
NURSE_RENAME = {
    "nursingchartoffset": OFFSET,
    "nursingchartcelltypevallabel": LABEL,
    "nursingchartcelltypevalname": NAME,
    "nursingchartvalue": VALUE,
}

MODEL_TYPES = {
    STAY: T.LongType(), "gender": T.IntegerType(), "age": T.IntegerType(),
    "ethnicity": T.IntegerType(), "apacheadmissiondx": T.IntegerType(),
    "hospitaldischargeyear": T.IntegerType(), "hospitaldischargeoffset": T.LongType(),
    "admissionheight": T.DoubleType(), "hospitaladmitoffset": T.LongType(),
    "admissionweight": T.DoubleType(), "hospitaldischargestatus": T.IntegerType(),
    "unitdischargeoffset": T.LongType(), "unitdischargestatus": T.IntegerType(),
}

FEATURE_COLUMNS = (STAY, OFFSET) + VARIABLE_COLUMNS + STATIC_COLUMNS


def feature_schema(variable_columns: tuple[str, ...] = VARIABLE_COLUMNS) -> T.StructType:
    """Schema of the hourly feature table."""
    fields = [T.StructField(STAY, T.LongType()), T.StructField(OFFSET, T.LongType())]
    fields += [T.StructField(c, T.DoubleType()) for c in variable_columns]
    fields += [T.StructField(c, MODEL_TYPES[c]) for c in STATIC_COLUMNS]
    return T.StructType(fields)


@dataclass(frozen=True)
class SeriesOptions:
    """Knobs of the series stage; defaults reproduce the preset's behaviour.

    ``extra_labs`` (test names) and ``extra_labels`` (charting labels) become variables
    beside the catalogue's. They have no normal value and no range.
    """

    bin_width: int = BIN_WIDTH
    min_bins: int = MIN_BINS
    max_bins: int = MAX_BINS
    strategy: str = "normal"
    lead_columns: tuple[str, ...] = ("glucose",)
    segmented_lead: bool = False
    extra_labs: tuple[str, ...] = ()
    extra_labels: tuple[str, ...] = ()

    @property
    def variables(self) -> tuple[str, ...]:
        """Event names that become columns, each once."""
        return tuple(dict.fromkeys((*VARIABLES, *self.extra_labs, *self.extra_labels)))

    @property
    def variable_columns(self) -> tuple[str, ...]:
        return tuple(column_name(v) for v in self.variables)
