"""DuckDB statements of what the queries return, over views patient, lab and nursecharting.

These restate each job's result in plain SQL, formulated separately from the
Spark plans (for instance the duplicate rule uses ``bool_or`` rather than a NaN
ordering, and the latest row of a bin a ``row_number``). Tests run both engines
on the same tables and compare. Queries whose output is not fully determined
(ties in positions, file order) have no statement here.
"""

from __future__ import annotations

import string

from stayframe import spec

_WS = "e' \\t\\n\\r\\x0b\\x0c'"
_NUMBER = (
    "(?i)[+-]?(inf|infinity|([0-9]+(_[0-9]+)*([.]([0-9]+(_[0-9]+)*)?)?|[.][0-9]+(_[0-9]+)*)"
    "(e[+-]?[0-9]+(_[0-9]+)*)?)"
)
_TOKENS = ", ".join(f"'{t}'" for t in ("",) + spec.MISSING_TOKENS)


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in(values) -> str:
    return ", ".join(_q(v) for v in values)


def _num(x: str) -> str:
    t = f"trim({x}, {_WS})"
    return (f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') "
            f"THEN TRY_CAST(replace({t}, '_', '') AS DOUBLE) END")


def _tok(x: str) -> str:
    return f"CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END"


VARS = list(zip(spec.VARIABLES, spec.VARIABLE_COLUMNS))
NURSE_VARS = list(zip(spec.NURSE_VARIABLES, spec.NURSE_VARIABLE_COLUMNS))
STATICS = ", ".join(f"c.{c}" for c in spec.STATIC_COLUMNS)
FEATURES = ", ".join(spec.FEATURE_COLUMNS)
STAY_COLS = ", ".join(spec.STAY_COLUMNS)
MODEL_COLS = ", ".join(spec.MODEL_COLUMNS)

COHORT_CTES = f"""
P AS (
  SELECT patientunitstayid, uniquepid, {_tok('gender')} AS gender,
    {_tok('age')} AS age, {_tok('ethnicity')} AS ethnicity,
    {_tok('apacheadmissiondx')} AS apacheadmissiondx,
    CAST(hospitaldischargeyear AS INT) AS hospitaldischargeyear,
    CAST(hospitaldischargeoffset AS BIGINT) AS hospitaldischargeoffset,
    CAST(admissionheight AS DOUBLE) AS admissionheight,
    CAST(hospitaladmitoffset AS BIGINT) AS hospitaladmitoffset,
    CAST(admissionweight AS DOUBLE) AS admissionweight,
    {_tok('hospitaldischargestatus')} AS hospitaldischargestatus,
    CAST(unitdischargeoffset AS BIGINT) AS unitdischargeoffset,
    {_tok('unitdischargestatus')} AS unitdischargestatus
  FROM patient),
AGED AS (
  SELECT * REPLACE (CAST(CASE WHEN age = '> 89' THEN 90
      WHEN regexp_full_match(trim(age, {_WS}), '[+-]?[0-9]+')
        THEN coalesce(TRY_CAST(trim(age, {_WS}) AS INT), -1)
      ELSE -1 END AS INT) AS age)
  FROM P),
FA AS (SELECT * FROM AGED WHERE age BETWEEN {spec.MIN_AGE} AND {spec.MAX_AGE}),
SSP AS (
  SELECT * FROM FA WHERE uniquepid IN (
    SELECT uniquepid FROM FA WHERE uniquepid IS NOT NULL
    GROUP BY uniquepid HAVING count(*) = 1)),
DXL AS (SELECT *, coalesce(apacheadmissiondx, 'nodx') AS dx_label FROM SSP),
DICT AS (
  SELECT dx_label AS label, CAST(row_number() OVER (ORDER BY first_stay) - 1 AS INT) AS code
  FROM (SELECT dx_label, min(patientunitstayid) AS first_stay FROM DXL GROUP BY dx_label)),
COHORT AS (
  SELECT d.patientunitstayid,
    CAST(CASE d.gender WHEN 'Female' THEN 1 WHEN 'Male' THEN 2 ELSE 0 END AS INT) AS gender,
    d.age,
    CAST(CASE d.ethnicity WHEN 'Asian' THEN 1 WHEN 'African American' THEN 2
      WHEN 'Caucasian' THEN 3 WHEN 'Hispanic' THEN 4 WHEN 'Native American' THEN 5
      ELSE 0 END AS INT) AS ethnicity,
    DICT.code AS apacheadmissiondx,
    d.hospitaldischargeyear, d.hospitaldischargeoffset, d.admissionheight,
    d.hospitaladmitoffset, d.admissionweight,
    CAST(CASE d.hospitaldischargestatus WHEN 'Alive' THEN 0 WHEN 'Expired' THEN 1 ELSE 2 END
      AS INT) AS hospitaldischargestatus,
    d.unitdischargeoffset,
    CAST(CASE d.unitdischargestatus WHEN 'Alive' THEN 0 WHEN 'Expired' THEN 1 ELSE 2 END
      AS INT) AS unitdischargestatus
  FROM DXL d JOIN DICT ON d.dx_label = DICT.label)"""

_NAME1 = ("CASE WHEN nursingchartcelltypevalname = 'Value' THEN nursingchartcelltypevallabel "
          "ELSE nursingchartcelltypevalname END")
_RENAMED = "CASE n1 " + " ".join(
    f"WHEN {_q(a)} THEN {_q(b)}" for a, b in spec.NURSE_RENAMES) + " ELSE n1 END"

EVENT_CTES = f"""
LABE AS (
  SELECT patientunitstayid, CAST(labresultoffset AS BIGINT) AS itemoffset,
    CASE WHEN labname = 'bedside glucose' THEN 'glucose' ELSE labname END AS itemname,
    {_num('labresult')} AS itemvalue
  FROM lab WHERE labname IN ({_in(spec.LAB_ITEMS)})),
NCS AS (
  SELECT *, {_NAME1} AS n1, {_num('nursingchartvalue')} AS v
  FROM nursecharting
  WHERE nursingchartcelltypevallabel IN ({_in(spec.NURSE_LABELS)})
     OR nursingchartcelltypevalname IN ({_in(spec.NURSE_NAMES)})),
NCE AS (
  SELECT patientunitstayid, CAST(nursingchartoffset AS BIGINT) AS itemoffset,
    CASE WHEN nursingchartcelltypevallabel = 'Arterial Line MAP (mmHg)' THEN 'MAP (mmHg)'
      ELSE {_RENAMED} END AS itemname,
    CASE WHEN nursingchartcelltypevalname = 'Temperature (F)'
      THEN (v - 32.0) * (CAST(5 AS DOUBLE) / CAST(9 AS DOUBLE)) ELSE v END AS itemvalue
  FROM NCS),
EV AS (SELECT * FROM NCE UNION ALL SELECT * FROM LABE)"""


def _wide_select(source: str, variables) -> str:
    cols = ",\n    ".join(
        f"CASE WHEN bool_or(itemname = {_q(n)} AND itemvalue IS NULL) THEN NULL "
        f"ELSE max(CASE WHEN itemname = {_q(n)} THEN itemvalue END) END AS {c}"
        for n, c in variables
    )
    return (f"SELECT patientunitstayid, itemoffset,\n    {cols}\n  FROM {source}"
            f" GROUP BY patientunitstayid, itemoffset")


def _binned(source: str, columns) -> str:
    means = ", ".join(
        f"avg({c}) OVER (PARTITION BY patientunitstayid, bin) AS mean_{c}" for c in columns)
    picks = ", ".join(f"coalesce({c}, mean_{c}) AS {c}" for c in columns)
    return f"""(SELECT patientunitstayid, bin AS itemoffset, {picks} FROM (
    SELECT *, row_number() OVER (PARTITION BY patientunitstayid, bin
        ORDER BY itemoffset DESC) AS latest, {means}
    FROM {source}) WHERE latest = 1)"""


_ANY = "coalesce(" + ", ".join(spec.VARIABLE_COLUMNS) + ")"
_ANY_NURSE = "coalesce(" + ", ".join(spec.NURSE_VARIABLE_COLUMNS) + ")"

SERIES_CTES = f"""
E AS (
  SELECT * FROM EV WHERE itemoffset IS NOT NULL
    AND patientunitstayid IN (SELECT patientunitstayid FROM COHORT)),
WIDE AS ({_wide_select('E', VARS)}),
SHIFTED AS (
  SELECT * REPLACE (lead(glucose) OVER (PARTITION BY patientunitstayid
      ORDER BY itemoffset) AS glucose)
  FROM WIDE),
KEPT AS (SELECT *, itemoffset // {spec.BIN_WIDTH} AS bin FROM SHIFTED WHERE {_ANY} IS NOT NULL),
BINNED AS {_binned('KEPT', spec.VARIABLE_COLUMNS)},
H AS (
  SELECT b.*, {STATICS}
  FROM BINNED b JOIN COHORT c ON b.patientunitstayid = c.patientunitstayid),
NB AS (SELECT patientunitstayid, CAST(count(*) AS BIGINT) AS n_bins FROM H GROUP BY 1),
GATED AS (
  SELECT H.* FROM H JOIN NB ON H.patientunitstayid = NB.patientunitstayid
  WHERE n_bins BETWEEN {spec.MIN_BINS} AND {spec.MAX_BINS})"""


def _normal(source: str) -> str:
    fills = ", ".join(
        f"coalesce({c}, CAST({v!r} AS DOUBLE)) AS {c}" for c, v in spec.NORMAL_VALUES.items())
    return f"(SELECT * REPLACE ({fills}) FROM {source})"


def _clip(source: str) -> str:
    clamps = ", ".join(
        f"CASE WHEN {c} < CAST({lo!r} AS DOUBLE) THEN CAST({lo!r} AS DOUBLE) "
        f"WHEN {c} > CAST({hi!r} AS DOUBLE) THEN CAST({hi!r} AS DOUBLE) ELSE {c} END AS {c}"
        for c, (lo, hi) in spec.BOUNDS.items())
    return f"(SELECT * REPLACE ({clamps}) FROM {source})"


def _carry(source: str, backward: bool) -> str:
    if backward:
        frame = "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
        fn = "first_value"
    else:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        fn = "last_value"
    fills = ", ".join(
        f"{fn}({c} IGNORE NULLS) OVER (PARTITION BY patientunitstayid ORDER BY itemoffset "
        f"{frame}) AS {c}" for c in spec.VARIABLE_COLUMNS)
    return f"(SELECT * REPLACE ({fills}) FROM {source})"


def _zero(source: str) -> str:
    cols = [c for c in spec.FEATURE_COLUMNS if c != spec.STAY]
    fills = ", ".join(f"coalesce({c}, 0) AS {c}" for c in cols)
    return f"(SELECT * REPLACE ({fills}) FROM {source})"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_ALL = _with(COHORT_CTES, EVENT_CTES, SERIES_CTES)
FINAL = f"{_ALL}SELECT {FEATURES} FROM {_clip(_normal('GATED'))}"

HOURLY_FEATURES = FINAL
HOURLY_FEATURES_FORWARD = f"{_ALL}SELECT {FEATURES} FROM {_clip(_normal(_carry('GATED', False)))}"
ATTACH_STATICS = f"{_ALL}SELECT {FEATURES} FROM H"
IMPUTE_ZERO = f"{_ALL}SELECT {FEATURES} FROM {_zero('H')}"
IMPUTE_NORMAL = f"{_ALL}SELECT {FEATURES} FROM {_normal('H')}"
IMPUTE_FORWARD = f"{_ALL}SELECT {FEATURES} FROM {_normal(_carry('H', False))}"
IMPUTE_BACKWARD = f"{_ALL}SELECT {FEATURES} FROM {_normal(_carry('H', True))}"
CLIP_RANGES = f"{_ALL}SELECT {FEATURES} FROM {_clip('H')}"
FILTER_SERIES_LENGTH = (
    f"{_ALL}SELECT patientunitstayid, n_bins FROM NB "
    f"WHERE n_bins BETWEEN {spec.MIN_BINS} AND {spec.MAX_BINS}"
)
ACCEPTED_STAY_COUNT = (
    f"{_ALL}SELECT CAST(count(DISTINCT patientunitstayid) AS BIGINT) AS accepted_stays "
    f"FROM GATED"
)
PRUNE_STAYS = (
    f"{_ALL}SELECT {MODEL_COLS} FROM COHORT WHERE patientunitstayid IN "
    f"(SELECT patientunitstayid FROM GATED)"
)
PRUNE_EXPORTS = f"""{_ALL}SELECT patientunitstayid, coalesce(l.n, 0) AS lab_rows, coalesce(c.n, 0) AS nurse_rows, n_bins AS hourly_rows
FROM NB LEFT JOIN (SELECT patientunitstayid, count(*) AS n FROM LABE GROUP BY 1) l USING (patientunitstayid)
LEFT JOIN (SELECT patientunitstayid, count(*) AS n FROM NCE GROUP BY 1) c USING (patientunitstayid)
WHERE n_bins BETWEEN {spec.MIN_BINS} AND {spec.MAX_BINS}"""
REJECTED_STAYS = f"""{_ALL}SELECT patientunitstayid, n_bins,
  CASE WHEN n_bins = 0 THEN 'no_events' WHEN n_bins < {spec.MIN_BINS} THEN 'too_few_bins'
       ELSE 'too_many_bins' END AS reason
FROM (SELECT c.patientunitstayid, CAST(coalesce(NB.n_bins, 0) AS BIGINT) AS n_bins
      FROM COHORT c LEFT JOIN NB ON c.patientunitstayid = NB.patientunitstayid)
WHERE n_bins NOT BETWEEN {spec.MIN_BINS} AND {spec.MAX_BINS}"""
BIN_TIMESERIES = f"{_ALL}SELECT * FROM BINNED"
EVENTS_TO_TIMESERIES = f"{_ALL}SELECT * FROM WIDE"
LEAD_GLUCOSE = f"{_ALL}SELECT patientunitstayid, itemoffset, glucose FROM SHIFTED"
DROP_EMPTY_ROWS = f"{_ALL}SELECT * EXCLUDE (bin) FROM KEPT"
FILL_BIN_MEAN = f"""{_ALL}SELECT patientunitstayid, itemoffset, bin, {", ".join(
    f"coalesce({c}, avg({c}) OVER (PARTITION BY patientunitstayid, bin)) AS {c}"
    for c in spec.VARIABLE_COLUMNS)} FROM KEPT"""
LAST_ROW_PER_BIN = (
    f"{_ALL}SELECT patientunitstayid, bin, max(itemoffset) AS last_offset FROM KEPT "
    f"GROUP BY patientunitstayid, bin"
)
RESOLVE_DUPLICATES = f"""{_ALL}SELECT patientunitstayid, itemoffset, itemname,
  CASE WHEN bool_or(itemvalue IS NULL) THEN NULL ELSE max(itemvalue) END AS itemvalue
FROM E GROUP BY patientunitstayid, itemoffset, itemname"""
PIVOT_EVENTS = f"""{_ALL}, R AS (
  SELECT patientunitstayid, itemoffset, itemname,
    CASE WHEN bool_or(itemvalue IS NULL) THEN NULL ELSE max(itemvalue) END AS itemvalue
  FROM E GROUP BY patientunitstayid, itemoffset, itemname)
SELECT patientunitstayid, itemoffset, {", ".join(
    f"max(CASE WHEN itemname = {_q(n)} THEN itemvalue END) AS {c}" for n, c in VARS)}
FROM R WHERE itemname IN ({_in(spec.VARIABLES)}) GROUP BY patientunitstayid, itemoffset"""
ATTACH_STAY_KEY = f"{_ALL}SELECT DISTINCT patientunitstayid, itemoffset FROM E"
PAD_VARIABLES = f"""{_ALL}SELECT s.patientunitstayid, v.variable, (o.itemname IS NOT NULL) AS observed
FROM (SELECT DISTINCT patientunitstayid FROM E) s
CROSS JOIN (VALUES {", ".join(f"({_q(n)})" for n in spec.VARIABLES)}) v(variable)
LEFT JOIN (SELECT DISTINCT patientunitstayid, itemname FROM E) o
  ON o.patientunitstayid = s.patientunitstayid AND o.itemname = v.variable"""
ORDER_EVENTS = f"""{_ALL}SELECT *, CAST(row_number() OVER (PARTITION BY patientunitstayid
  ORDER BY itemoffset, itemname, itemvalue NULLS LAST) AS INT) AS position FROM E"""
RESTRICT_TO_COHORT = (
    f"{_ALL}SELECT * FROM EV WHERE patientunitstayid IN (SELECT patientunitstayid FROM COHORT)"
)
UNION_EVENTS = f"{_with(EVENT_CTES)}SELECT * FROM EV"
LAB_EVENTS = f"{_with(EVENT_CTES)}SELECT * FROM LABE"
NURSE_EVENTS = f"{_with(EVENT_CTES)}SELECT * FROM NCE"
LAB_OF_COHORT = (
    f"{_ALL}SELECT * FROM LABE WHERE patientunitstayid IN (SELECT patientunitstayid FROM COHORT)"
)
NURSE_OF_COHORT = (
    f"{_ALL}SELECT * FROM NCE WHERE patientunitstayid IN (SELECT patientunitstayid FROM COHORT)"
)
HOURLY_VITALS = f"""{_with(EVENT_CTES)}, WN AS ({_wide_select(
    '(SELECT * FROM NCE WHERE itemoffset IS NOT NULL)', NURSE_VARS)}),
KN AS (SELECT *, itemoffset // {spec.BIN_WIDTH} AS bin FROM WN WHERE {_ANY_NURSE} IS NOT NULL)
SELECT * FROM {_binned('KN', spec.NURSE_VARIABLE_COLUMNS)}"""

# Resolved values of the first day, clamped to the range of their variable.
FIRST_DAY_SUMMARY = f"""{_ALL}, R AS (
  SELECT patientunitstayid, itemoffset, itemname,
    CASE WHEN bool_or(itemvalue IS NULL) THEN NULL ELSE max(itemvalue) END AS itemvalue
  FROM E WHERE itemoffset BETWEEN 0 AND 1439 GROUP BY patientunitstayid, itemoffset, itemname),
B(variable, low, high) AS (VALUES {", ".join(
    f"({_q(n)}, CAST({spec.BOUNDS[c][0]} AS DOUBLE), CAST({spec.BOUNDS[c][1]} AS DOUBLE))" for n, c in VARS)}),
D AS (
  SELECT patientunitstayid, itemoffset, variable, least(greatest(itemvalue, low), high) AS v
  FROM R JOIN B ON itemname = variable WHERE itemvalue IS NOT NULL)
SELECT c.patientunitstayid, b.variable, count(v) AS n_values, min(v) AS minimum, max(v) AS maximum,
  avg(v) AS mean, arg_max(v, itemoffset) AS last_value
FROM COHORT c CROSS JOIN B b
LEFT JOIN D ON D.patientunitstayid = c.patientunitstayid AND D.variable = b.variable
GROUP BY c.patientunitstayid, b.variable"""
STAY_EVENT_PROFILE = f"""{_with(EVENT_CTES)}, X AS (
  SELECT patientunitstayid, 'lab' AS source, labid AS id, labresultoffset AS minute,
    CASE WHEN labname = 'bedside glucose' THEN 'glucose' ELSE labname END AS variable,
    {_num('labresult')} IS NULL AS lost
  FROM lab WHERE labname IN ({_in(spec.LAB_ITEMS)})
  UNION ALL
  SELECT patientunitstayid, 'nurse', nursingchartid, nursingchartoffset,
    CASE WHEN nursingchartcelltypevallabel = 'Arterial Line MAP (mmHg)' THEN 'MAP (mmHg)' ELSE {_RENAMED} END,
    v IS NULL
  FROM NCS)
SELECT patientunitstayid, variable, count(*) AS raw_events, count(*) - count(DISTINCT (source, id)) AS repeats,
  count(*) FILTER (lost) AS unparsable, count(*) FILTER (minute IS NULL) AS no_offset,
  count(DISTINCT minute) AS resolved_minutes, count(DISTINCT minute) FILTER (lost) AS lost_minutes
FROM X WHERE variable IN ({_in(spec.VARIABLES)}) GROUP BY patientunitstayid, variable"""
FEATURE_QUALITY_REPORT = f"{_ALL}, N AS {_normal('GATED')}, L AS {_clip('N')}\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS feature, (SELECT count(*) FROM GATED) AS n_rows,
  (SELECT count(*) FROM GATED WHERE {c} IS NULL) AS filled, (SELECT count(*) FROM N WHERE {c} < {low}) AS raised,
  (SELECT count(*) FROM N WHERE {c} > {high}) AS lowered, min({c}) AS minimum, avg({c}) AS mean, max({c}) AS maximum
FROM L""" for c, (low, high) in spec.BOUNDS.items())
COHORT_CHARACTERISTICS = f"""{_ALL}SELECT
  patientunitstayid IN (SELECT patientunitstayid FROM GATED) AS accepted, hospitaldischargestatus,
  count(*) AS stays, count(*) FILTER (gender = 1) AS female, count(*) FILTER (unitdischargestatus = 1) AS unit_deaths,
  CAST(median(age) AS DOUBLE) AS median_age, median(admissionheight) AS median_height,
  median(admissionweight) AS median_weight, CAST(median(unitdischargeoffset) AS DOUBLE) AS median_stay_minutes
FROM COHORT GROUP BY 1, 2"""
FEATURES_AS_KNOWN = f"""{_with(COHORT_CTES, EVENT_CTES)}, K AS (
  SELECT patientunitstayid, labresultoffset AS minute, coalesce(labresultrevisedoffset, labresultoffset) AS entered,
    CASE WHEN labname = 'bedside glucose' THEN 'glucose' ELSE labname END AS itemname, {_num('labresult')} AS v
  FROM lab WHERE labname IN ({_in(spec.LAB_ITEMS)})
  UNION ALL
  SELECT patientunitstayid, nursingchartoffset, nursingchartentryoffset,
    CASE WHEN nursingchartcelltypevallabel = 'Arterial Line MAP (mmHg)' THEN 'MAP (mmHg)' ELSE {_RENAMED} END,
    CASE WHEN nursingchartcelltypevalname = 'Temperature (F)'
      THEN (v - 32.0) * (CAST(5 AS DOUBLE) / CAST(9 AS DOUBLE)) ELSE v END
  FROM NCS),
T AS (SELECT patientunitstayid, unnest(range(1, unitdischargeoffset // 60 + 1)) AS hour FROM COHORT),
V AS (
  SELECT T.patientunitstayid, hour, CAST(count(DISTINCT itemname) AS INT) AS n_known, {", ".join(
      f"arg_max(v, (minute, v)) FILTER (itemname = {_q(n)}) AS {c}" for n, c in VARS)}
  FROM T LEFT JOIN K ON K.patientunitstayid = T.patientunitstayid AND minute <= 60 * hour AND entered <= 60 * hour
    AND v IS NOT NULL AND itemname IN ({_in(spec.VARIABLES)})
  GROUP BY T.patientunitstayid, hour)
SELECT patientunitstayid, hour, n_known, {", ".join(
    f"least(greatest(coalesce({c}, {spec.NORMAL_VALUES[c]}), {spec.BOUNDS[c][0]}), {spec.BOUNDS[c][1]})::DOUBLE AS {c}"
    for _, c in VARS)} FROM V"""
_STEP = (*spec.VARIABLE_COLUMNS, "age", "admissionheight", "admissionweight")
TRAINING_SEQUENCES = f"""{_ALL}, F AS (
  SELECT f.*, hospitaldischargeyear <= 2014 AS training
  FROM {_clip(_normal('GATED'))} f JOIN COHORT c ON c.patientunitstayid = f.patientunitstayid),
R AS (SELECT {", ".join(f"min({c}) AS min_{c}, max({c}) AS max_{c}" for c in _STEP)} FROM F WHERE training HAVING count(*) > 0)
SELECT patientunitstayid, training, CAST(count(*) AS INT) AS n_steps,
  list([{", ".join(
      f"CASE WHEN max_{c} = min_{c} THEN 0 ELSE ({c} - min_{c}) / CAST(max_{c} - min_{c} AS DOUBLE) END" for c in _STEP)}]
    ORDER BY itemoffset) || list_transform(range(200 - count(*)), lambda i: [{", ".join("0.0" for _ in _STEP)}]) AS steps,
  list(itemoffset ORDER BY itemoffset) AS hours,
  list(unitdischargeoffset - 60 * itemoffset ORDER BY itemoffset) AS minutes_left,
  CASE WHEN hospitaldischargestatus < 2 THEN hospitaldischargestatus END AS died
FROM F CROSS JOIN R GROUP BY patientunitstayid, training, hospitaldischargestatus"""


def _plain(x: str) -> str:
    return f"translate(trim({x}, {_WS}), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


# Candidates are found by their corrected spelling; each has the first reason that holds.
QUARANTINE_EVENTS = f"""WITH X AS (
  SELECT 'lab' AS source, labid AS event_id, patientunitstayid, labname AS item, labresult AS raw_value,
    labresultoffset AS minute, labname IN ({_in(spec.LAB_ITEMS)}) AS exact
  FROM lab WHERE {_plain('labname')} IN ({_in(x.lower() for x in spec.LAB_ITEMS)})
  UNION ALL
  SELECT 'nursecharting', nursingchartid, patientunitstayid, nursingchartcelltypevalname, nursingchartvalue, nursingchartoffset,
    coalesce(nursingchartcelltypevallabel IN ({_in(spec.NURSE_LABELS)}), false)
      OR coalesce(nursingchartcelltypevalname IN ({_in(spec.NURSE_NAMES)}), false)
  FROM nursecharting
  WHERE {_plain('nursingchartcelltypevallabel')} IN ({_in(x.lower() for x in spec.NURSE_LABELS)})
     OR {_plain('nursingchartcelltypevalname')} IN ({_in(x.lower() for x in spec.NURSE_NAMES)})),
R AS (
  SELECT *, CASE WHEN patientunitstayid NOT IN (SELECT patientunitstayid FROM patient) THEN 'unknown_stay'
    WHEN NOT exact THEN 'misspelt' WHEN minute IS NULL THEN 'no_offset'
    WHEN raw_value IS NULL OR trim(raw_value, {_WS}) = '' THEN 'missing'
    WHEN ({_num('raw_value')}) IS NULL THEN 'unparsable' END AS reason
  FROM X)
SELECT DISTINCT source, event_id, patientunitstayid, item, raw_value, reason FROM R WHERE reason IS NOT NULL"""

_COHORT = _with(COHORT_CTES)
CSV_SCAN = f"{_COHORT}SELECT * FROM P"
SELECT_STAY_COLUMNS = f"SELECT {STAY_COLS} FROM patient"
SELECT_MODEL_COLUMNS = f"SELECT {MODEL_COLS} FROM patient"
NORMALIZE_AGE = f"{_COHORT}SELECT patientunitstayid, age FROM AGED"
FILTER_AGE = f"{_COHORT}SELECT patientunitstayid, uniquepid, age FROM FA"
STAYS_PER_PERSON = (
    f"{_COHORT}SELECT uniquepid, CAST(count(*) AS BIGINT) AS n_stays FROM FA "
    f"WHERE uniquepid IS NOT NULL GROUP BY uniquepid"
)
SINGLE_STAY_PATIENTS = f"{_COHORT}SELECT patientunitstayid, uniquepid FROM SSP"
BUILD_COHORT = f"{_COHORT}SELECT {MODEL_COLS} FROM COHORT"
STAY_TABLE = f"{_COHORT}SELECT {STAY_COLS} FROM COHORT"
COHORT_STAY_IDS = f"{_COHORT}SELECT DISTINCT patientunitstayid FROM COHORT"
ENCODE_DIAGNOSIS = f"{_COHORT}SELECT patientunitstayid, apacheadmissiondx FROM COHORT"
DIAGNOSIS_DICTIONARY = f"{_COHORT}SELECT label, code FROM DICT"
APPLY_DICTIONARY = f"""{_COHORT}SELECT P.patientunitstayid, DICT.code AS apacheadmissiondx
FROM P LEFT JOIN DICT ON coalesce(P.apacheadmissiondx, 'nodx') = DICT.label"""


def _code(column: str, cases: str, default: int) -> str:
    return (f"{_COHORT}SELECT patientunitstayid, CAST(CASE {column} {cases} ELSE {default} END "
            f"AS INT) AS {column} FROM P")


ENCODE_GENDER = _code("gender", "WHEN 'Female' THEN 1 WHEN 'Male' THEN 2", 0)
ENCODE_ETHNICITY = _code(
    "ethnicity", "WHEN 'Asian' THEN 1 WHEN 'African American' THEN 2 WHEN 'Caucasian' THEN 3 "
    "WHEN 'Hispanic' THEN 4 WHEN 'Native American' THEN 5", 0)
ENCODE_HOSPITAL_STATUS = _code("hospitaldischargestatus", "WHEN 'Alive' THEN 0 WHEN 'Expired' THEN 1", 2)
ENCODE_UNIT_STATUS = _code("unitdischargestatus", "WHEN 'Alive' THEN 0 WHEN 'Expired' THEN 1", 2)

SELECT_LAB_COLUMNS = "SELECT patientunitstayid, labresultoffset, labname, labresult FROM lab"
RENAME_LAB_COLUMNS = (
    "SELECT patientunitstayid, labresultoffset AS itemoffset, labname AS itemname, "
    "labresult AS itemvalue FROM lab"
)
FILTER_LAB_ITEMS = f"{SELECT_LAB_COLUMNS} WHERE labname IN ({_in(spec.LAB_ITEMS)})"
UNIFY_LAB_NAMES = (
    "SELECT DISTINCT labid, CASE WHEN labname = 'bedside glucose' THEN 'glucose' ELSE labname "
    f"END AS itemname FROM lab WHERE labname IN ({_in(spec.LAB_ITEMS)})"
)
_NURSE5 = ("patientunitstayid, nursingchartoffset, nursingchartcelltypevallabel, "
           "nursingchartcelltypevalname, nursingchartvalue")
SELECT_NURSE_COLUMNS = f"SELECT {_NURSE5} FROM nursecharting"
RENAME_NURSE_COLUMNS = (
    "SELECT patientunitstayid, nursingchartoffset AS itemoffset, "
    "nursingchartcelltypevallabel AS itemlabel, nursingchartcelltypevalname AS itemname, "
    "nursingchartvalue AS itemvalue FROM nursecharting"
)
FILTER_NURSE_ITEMS = f"{_with(EVENT_CTES)}SELECT {_NURSE5} FROM NCS"
UNIFY_NURSE_NAMES = f"""{_with(EVENT_CTES)}SELECT DISTINCT nursingchartid,
  CASE WHEN nursingchartcelltypevallabel = 'Arterial Line MAP (mmHg)' THEN 'MAP (mmHg)'
    ELSE {_RENAMED} END AS itemname
FROM NCS"""
CONVERT_TEMPERATURE = f"""SELECT DISTINCT nursingchartid,
  ({_num('nursingchartvalue')} - 32.0) * (CAST(5 AS DOUBLE) / CAST(9 AS DOUBLE)) AS celsius
FROM nursecharting WHERE nursingchartcelltypevalname = 'Temperature (F)'"""
CLEAN_NUMERIC_VALUES = f"""SELECT raw, {_num('raw')} AS value FROM (
  SELECT DISTINCT raw FROM (SELECT labresult AS raw FROM lab
    UNION ALL SELECT nursingchartvalue AS raw FROM nursecharting) WHERE raw IS NOT NULL)"""
BIN_INDEX = f"""SELECT itemoffset, itemoffset // {spec.BIN_WIDTH} AS bin FROM (
  SELECT DISTINCT CAST(o AS BIGINT) AS itemoffset FROM (
    SELECT labresultoffset AS o FROM lab UNION ALL
    SELECT nursingchartoffset AS o FROM nursecharting) WHERE o IS NOT NULL)"""


def reference_sql() -> dict[str, str]:
    """Statement per query name."""
    return {
        "csv_scan": CSV_SCAN,
        "select_stay_columns": SELECT_STAY_COLUMNS,
        "select_model_columns": SELECT_MODEL_COLUMNS,
        "normalize_age": NORMALIZE_AGE,
        "filter_age": FILTER_AGE,
        "stays_per_person": STAYS_PER_PERSON,
        "single_stay_patients": SINGLE_STAY_PATIENTS,
        "cohort_stay_ids": COHORT_STAY_IDS,
        "encode_diagnosis": ENCODE_DIAGNOSIS,
        "diagnosis_dictionary": DIAGNOSIS_DICTIONARY,
        "apply_dictionary": APPLY_DICTIONARY,
        "encode_gender": ENCODE_GENDER,
        "encode_ethnicity": ENCODE_ETHNICITY,
        "encode_hospital_status": ENCODE_HOSPITAL_STATUS,
        "encode_unit_status": ENCODE_UNIT_STATUS,
        "build_cohort": BUILD_COHORT,
        "select_lab_columns": SELECT_LAB_COLUMNS,
        "rename_lab_columns": RENAME_LAB_COLUMNS,
        "filter_lab_items": FILTER_LAB_ITEMS,
        "unify_lab_names": UNIFY_LAB_NAMES,
        "lab_events": LAB_EVENTS,
        "select_nurse_columns": SELECT_NURSE_COLUMNS,
        "rename_nurse_columns": RENAME_NURSE_COLUMNS,
        "filter_nurse_items": FILTER_NURSE_ITEMS,
        "unify_nurse_names": UNIFY_NURSE_NAMES,
        "convert_temperature": CONVERT_TEMPERATURE,
        "drop_item_label": NURSE_EVENTS,
        "nurse_events": NURSE_EVENTS,
        "clean_numeric_values": CLEAN_NUMERIC_VALUES,
        "union_events": UNION_EVENTS,
        "restrict_to_cohort": RESTRICT_TO_COHORT,
        "resolve_duplicates": RESOLVE_DUPLICATES,
        "pivot_events": PIVOT_EVENTS,
        "attach_stay_key": ATTACH_STAY_KEY,
        "pad_variables": PAD_VARIABLES,
        "order_events": ORDER_EVENTS,
        "events_to_timeseries": EVENTS_TO_TIMESERIES,
        "lead_glucose": LEAD_GLUCOSE,
        "drop_empty_rows": DROP_EMPTY_ROWS,
        "bin_index": BIN_INDEX,
        "fill_bin_mean": FILL_BIN_MEAN,
        "last_row_per_bin": LAST_ROW_PER_BIN,
        "bin_timeseries": BIN_TIMESERIES,
        "hourly_vitals": HOURLY_VITALS,
        "attach_statics": ATTACH_STATICS,
        "impute": IMPUTE_ZERO,
        "impute_zero": IMPUTE_ZERO,
        "impute_forward": IMPUTE_FORWARD,
        "impute_backward": IMPUTE_BACKWARD,
        "impute_normal": IMPUTE_NORMAL,
        "clip_ranges": CLIP_RANGES,
        "filter_series_length": FILTER_SERIES_LENGTH,
        "hourly_features": HOURLY_FEATURES,
        "hourly_features_forward": HOURLY_FEATURES_FORWARD,
        "accepted_stay_count": ACCEPTED_STAY_COUNT,
        "prune_stays": PRUNE_STAYS,
        "prune_exports": PRUNE_EXPORTS,
        "rejected_stays": REJECTED_STAYS,
        "first_day_summary": FIRST_DAY_SUMMARY,
        "stay_event_profile": STAY_EVENT_PROFILE,
        "feature_quality_report": FEATURE_QUALITY_REPORT,
        "cohort_characteristics": COHORT_CHARACTERISTICS,
        "quarantine_events": QUARANTINE_EVENTS,
        "features_as_known": FEATURES_AS_KNOWN,
        "training_sequences": TRAINING_SEQUENCES,
        "stays_sink": STAY_TABLE,
        "stays_partitioned_sink": BUILD_COHORT,
        "lab_partitioned_sink": LAB_OF_COHORT,
        "nurse_partitioned_sink": NURSE_OF_COHORT,
        "partitioned_scan": RESTRICT_TO_COHORT,
        "series_partitioned_sink": HOURLY_FEATURES,
        "features_sink": HOURLY_FEATURES,
        "combine_series": HOURLY_FEATURES,
        "extract_hourly_dataset": HOURLY_FEATURES,
        "lab_events_stream": LAB_EVENTS,
        "nurse_events_stream": NURSE_EVENTS,
        "hourly_features_stream": HOURLY_FEATURES,
    }
