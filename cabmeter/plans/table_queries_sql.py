"""Plain SQL statements of what several table jobs return.

Each constant states one job's result over views named after the tables
(``taxi_trips``, ``trip_requests``, ``model_terms``, ``holdout_scores``) in
portable SQL that a single-node engine such as DuckDB runs as well.  The
test suite runs them next to the Spark jobs and compares the rows.  Rounding
is written as floor(x * 10^d + 0.5) / 10^d so that both sides use the same
floating-point steps.
"""

from cabmeter.operators.cleaning import CLEANING_RULES, DURATION_STEP, FEATURE_STEP, FIRST_STEP

RAW_COLUMNS = (
    "trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, "
    "mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee"
)

# Duration in minutes and one NULL-safe flag per cleaning rule, in rule order.
# NaN amounts are recognised through their text form, which some Parquet
# readers keep reliable where numeric NaN tests are not.
TRIP_FLAGS_CTE = """
durations AS (
  SELECT *,
         CAST(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 1e6 / 60e0
           AS trip_duration_min,
         lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan%' AS _nan_distance,
         lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan%' AS _nan_fare,
         lower(CAST(total_amount AS VARCHAR)) LIKE '%nan%' AS _nan_total
  FROM taxi_trips
), flagged AS (
  SELECT *,
    coalesce(tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
             AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00', false) AS r1,
    coalesce(trip_duration_min >= 1e0 AND trip_duration_min <= 180e0, false) AS r2,
    coalesce(trip_distance >= 1e-1 AND trip_distance <= 60e0 AND NOT _nan_distance, false) AS r3,
    coalesce(passenger_count >= 1 AND passenger_count <= 6, false) AS r4,
    coalesce(fare_amount > 0 AND NOT _nan_fare, false) AS r5,
    coalesce(total_amount > 0 AND NOT _nan_total, false) AS r6,
    coalesce(RatecodeID >= 1 AND RatecodeID <= 6, false) AS r7,
    coalesce(PULocationID >= 1 AND PULocationID <= 265, false) AS r8,
    coalesce(DOLocationID >= 1 AND DOLocationID <= 265, false) AS r9
  FROM durations
)"""

CLEAN_CTE = (
    "WITH"
    + TRIP_FLAGS_CTE
    + """, clean AS (
  SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration_min, trip_distance,
         passenger_count, fare_amount, total_amount,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS pickup_dayofweek,
         CAST(isodow(tpep_pickup_datetime) - 1 IN (5, 6) AS INTEGER) AS is_weekend,
         CAST(coalesce(PULocationID IN (1, 132, 138) OR DOLocationID IN (1, 132, 138), false) AS INTEGER)
           AS airport_trip,
         CAST(trip_duration_min >= 30e0 AS INTEGER) AS long_trip,
         CAST(VendorID AS VARCHAR) AS VendorID, CAST(RatecodeID AS VARCHAR) AS RatecodeID,
         CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID
  FROM flagged
  WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8 AND r9
)
"""
)

CLEAN_TRIPS_SQL = CLEAN_CTE + "SELECT * FROM clean"

HOURLY_LONG_TRIP_RATE_SQL = CLEAN_CTE + """
SELECT pickup_hour, avg(long_trip) AS long_trip_rate FROM clean GROUP BY pickup_hour"""

MODEL_INPUTS_SQL = CLEAN_CTE + """
SELECT trip_id, trip_distance, passenger_count, pickup_hour, pickup_dayofweek, is_weekend, airport_trip,
       VendorID, RatecodeID, PULocationID, DOLocationID, long_trip
FROM clean"""


def _r(expr: str, digits: int = 4) -> str:
    scale = f"1e{digits}"
    return f"floor(({expr}) * {scale} + 5e-1) / {scale}"


def _audit_select(before: str, after: str, step: str, description: str) -> str:
    removed = f"({before} - {after})"
    return (
        f"SELECT '{step}' AS step, '{description}' AS description, CAST({before} AS BIGINT) AS rows_before, "
        f"CAST({after} AS BIGINT) AS rows_after, CAST({removed} AS BIGINT) AS rows_removed, "
        f"CASE WHEN {before} > 0 THEN {_r(f'100e0 * {removed} / {before}')} ELSE 0e0 END AS step_removed_pct, "
        f"CASE WHEN raw_rows > 0 THEN {_r(f'100e0 * {after} / raw_rows')} ELSE 0e0 END AS retained_pct_of_raw "
        "FROM counts"
    )


_COUNTS = ", ".join(
    ["count(*) AS raw_rows"]
    + [f"count_if({' AND '.join(f'r{j}' for j in range(1, k + 1))}) AS kept_{k}" for k in range(1, 10)]
)

_AUDIT_ROWS = [
    _audit_select("raw_rows", "raw_rows", *FIRST_STEP),
    _audit_select("raw_rows", "raw_rows", *DURATION_STEP),
]
_before = "raw_rows"
for _k, _rule in enumerate(CLEANING_RULES, start=1):
    _AUDIT_ROWS.append(_audit_select(_before, f"kept_{_k}", _rule.step, _rule.description))
    _before = f"kept_{_k}"
_AUDIT_ROWS.append(_audit_select("kept_9", "kept_9", *FEATURE_STEP))

CLEANING_AUDIT_SQL = (
    "WITH" + TRIP_FLAGS_CTE + f", counts AS (SELECT {_COUNTS} FROM flagged)\n" + "\nUNION ALL\n".join(_AUDIT_ROWS)
)

REJECTED_TRIPS_SQL = (
    "WITH"
    + TRIP_FLAGS_CTE
    + f"""
SELECT {RAW_COLUMNS},
       CASE {' '.join(f"WHEN NOT r{k} THEN '{r.step}'" for k, r in enumerate(CLEANING_RULES, start=1))} END
         AS failed_step
FROM flagged
WHERE NOT (r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8 AND r9)"""
)

# One SQL per single-rule filter, keyed by the rule's step number.
_FILTER_FLAG = {r.step: f"r{k}" for k, r in enumerate(CLEANING_RULES, start=1)}


def _filter_sql(step: str) -> str:
    return "WITH" + TRIP_FLAGS_CTE + f"\nSELECT {RAW_COLUMNS} FROM flagged WHERE {_FILTER_FLAG[step]}"


FILTER_PICKUP_MONTH_SQL = _filter_sql("03_filter_pickup_month")
FILTER_DURATION_SQL = _filter_sql("04_filter_duration")
FILTER_DISTANCE_SQL = _filter_sql("05_filter_distance")
FILTER_PASSENGERS_SQL = _filter_sql("06_filter_passengers")
FILTER_POSITIVE_FARE_SQL = _filter_sql("07_filter_positive_fare")
FILTER_POSITIVE_TOTAL_SQL = _filter_sql("08_filter_positive_total")
FILTER_STANDARD_RATECODE_SQL = _filter_sql("09_filter_standard_ratecode")
FILTER_PICKUP_ZONE_SQL = _filter_sql("10_filter_pickup_zone")
FILTER_DROPOFF_ZONE_SQL = _filter_sql("11_filter_dropoff_zone")

_DURATION = "CAST(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 1e6 / 60e0"

TRIP_DURATION_SQL = f"SELECT trip_id, {_DURATION} AS trip_duration_min FROM taxi_trips"
PICKUP_HOUR_SQL = "SELECT trip_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour FROM taxi_trips"
PICKUP_DAYOFWEEK_SQL = (
    "SELECT trip_id, CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS pickup_dayofweek FROM taxi_trips"
)
IS_WEEKEND_SQL = (
    "SELECT trip_id, CAST(isodow(tpep_pickup_datetime) - 1 IN (5, 6) AS INTEGER) AS is_weekend FROM taxi_trips"
)
AIRPORT_TRIP_SQL = (
    "SELECT trip_id, CAST(coalesce(PULocationID IN (1, 132, 138) OR DOLocationID IN (1, 132, 138), false) "
    "AS INTEGER) AS airport_trip FROM taxi_trips"
)
LONG_TRIP_LABEL_SQL = f"SELECT trip_id, CAST({_DURATION} >= 30e0 AS INTEGER) AS long_trip FROM taxi_trips"
CATEGORICAL_IDS_SQL = (
    "SELECT trip_id, CAST(VendorID AS VARCHAR) AS VendorID, CAST(RatecodeID AS VARCHAR) AS RatecodeID, "
    "CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID FROM taxi_trips"
)

DATASET_SUMMARY_SQL = (
    "WITH"
    + TRIP_FLAGS_CTE
    + f""", s AS (
  SELECT count(*) AS raw_rows,
         count_if(r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8 AND r9) AS clean_rows,
         avg(CASE WHEN r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8 AND r9
                  THEN CAST(trip_duration_min >= 30e0 AS INTEGER) END) AS rate,
         median(CASE WHEN r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8 AND r9
                     THEN trip_duration_min END) AS med_dur,
         median(CASE WHEN r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8 AND r9
                     THEN trip_distance END) AS med_dist
  FROM flagged
)
SELECT CAST(raw_rows AS BIGINT) AS raw_rows, CAST(clean_rows AS BIGINT) AS clean_rows,
       CAST(clean_rows AS BIGINT) AS sample_rows, coalesce({_r('rate')}, 0e0) AS long_trip_rate,
       {_r('med_dur', 2)} AS median_trip_duration_min, {_r('med_dist', 2)} AS median_trip_distance
FROM s"""
)

TARGET_DISTRIBUTION_SQL = CLEAN_CTE + f""", c AS (
  SELECT count_if(long_trip = 0) AS n0, count_if(long_trip = 1) AS n1 FROM clean
)
SELECT 0 AS target_value, 'Under 30 minutes' AS label, CAST(n0 AS BIGINT) AS rows,
       CASE WHEN n0 + n1 > 0 THEN {_r('CAST(n0 AS DOUBLE) / (n0 + n1)')} ELSE 0e0 END AS share FROM c
UNION ALL
SELECT 1, '30+ minutes', CAST(n1 AS BIGINT),
       CASE WHEN n0 + n1 > 0 THEN {_r('CAST(n1 AS DOUBLE) / (n0 + n1)')} ELSE 0e0 END FROM c"""

DURATION_HISTOGRAM_SQL = CLEAN_CTE + """, r0 AS (
  SELECT min(trip_duration_min) AS lo0, max(trip_duration_min) AS hi0 FROM clean
), r AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 5e-1 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 5e-1 ELSE hi0 END AS hi
  FROM r0 WHERE lo0 IS NOT NULL
), w AS (SELECT lo, hi, (hi - lo) / 60e0 AS w FROM r),
binned AS (
  SELECT CAST(least(floor((trip_duration_min - lo) / w), 59) AS INTEGER) AS bin, count(*) AS n
  FROM clean, w GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS bin_lo,
       CASE WHEN g.bin = 59 THEN hi ELSE lo + (g.bin + 1) * w END AS bin_hi,
       CAST(coalesce(b.n, 0) AS BIGINT) AS rows
FROM w, (SELECT CAST(range AS INTEGER) AS bin FROM range(60)) g LEFT JOIN binned b ON b.bin = g.bin"""

SPLIT_SUMMARY_SQL = CLEAN_CTE + f""", c AS (
  SELECT count_if(long_trip = 0) AS c0, count_if(long_trip = 1) AS c1, count(*) AS n FROM clean
), t AS (
  SELECT *, CAST(ceil(n * 2e-1) AS BIGINT) AS test_rows FROM c
), q AS (
  SELECT *, n - test_rows AS train_rows,
         CASE WHEN n > 0 THEN ((n - test_rows) * c0) // n ELSE 0 END AS f0,
         CASE WHEN n > 0 THEN ((n - test_rows) * c1) // n ELSE 0 END AS f1,
         CASE WHEN n > 0 THEN ((n - test_rows) * c0) % n ELSE 0 END AS m0,
         CASE WHEN n > 0 THEN ((n - test_rows) * c1) % n ELSE 0 END AS m1
  FROM t
), a AS (
  SELECT *, f1 + CASE WHEN train_rows - f0 - f1 > 0 AND NOT (m0 >= m1) THEN 1 ELSE 0 END AS train1 FROM q
)
SELECT 'train' AS split, CAST(train_rows AS BIGINT) AS rows,
       CASE WHEN train_rows > 0 THEN {_r('CAST(train1 AS DOUBLE) / train_rows')} ELSE 0e0 END AS long_trip_rate FROM a
UNION ALL
SELECT 'test', CAST(test_rows AS BIGINT),
       CASE WHEN test_rows > 0 THEN {_r('CAST(c1 - train1 AS DOUBLE) / test_rows')} ELSE 0e0 END FROM a"""

BALANCED_CLASS_WEIGHTS_SQL = CLEAN_CTE + """, c AS (SELECT long_trip, count(*) AS rows FROM clean GROUP BY 1)
SELECT CAST(long_trip AS INTEGER) AS long_trip, CAST(rows AS BIGINT) AS rows,
       CAST((SELECT sum(rows) FROM c) AS DOUBLE) / (2e0 * rows) AS weight
FROM c"""

MAJORITY_BASELINE_SQL = CLEAN_CTE + """, s AS (
  SELECT CASE WHEN count_if(long_trip = 1) > count_if(long_trip = 0) THEN 1 ELSE 0 END AS y_pred,
         coalesce(avg(CAST(long_trip AS DOUBLE)), 0e0) AS y_score
  FROM clean
)
SELECT trip_number, CAST(y_pred AS INTEGER) AS y_pred, y_score FROM trip_requests, s"""

_CATEGORY_PAIRS = " UNION ALL ".join(
    f"SELECT '{n}' AS feature, {n} AS value FROM clean"
    for n in ("VendorID", "RatecodeID", "PULocationID", "DOLocationID")
)

BUCKET_RARE_CATEGORIES_SQL = CLEAN_CTE + f""", pairs AS ({_CATEGORY_PAIRS}),
counts AS (SELECT feature, value, count(*) AS n FROM pairs GROUP BY 1, 2),
modes AS (
  SELECT feature, arg_min(value, [-n::DOUBLE, 0]) AS mode FROM (
    SELECT feature, value, n, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) AS rk
    FROM counts WHERE value IS NOT NULL
  ) WHERE rk = 1 GROUP BY feature
), filled AS (
  SELECT c.feature, coalesce(c.value, m.mode) AS value, c.n FROM counts c JOIN modes m USING (feature)
), merged AS (SELECT feature, value, sum(n) AS n FROM filled GROUP BY 1, 2)
SELECT feature, value, CAST(n AS BIGINT) AS rows, CASE WHEN n >= 50 THEN value ELSE 'infrequent' END AS level
FROM merged"""

_CLASS_COUNTS = """counts AS (
  SELECT model,
         count_if(y_true = 1 AND y_pred = 1) AS tp, count_if(y_true = 1 AND y_pred = 0) AS fn,
         count_if(y_true = 0 AND y_pred = 1) AS fp, count_if(y_true = 0 AND y_pred = 0) AS tn,
         count(*) AS n
  FROM holdout_scores GROUP BY model
)"""


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif({den}, 0), 0e0)"


CONFUSION_MATRIX_SQL = f"""WITH {_CLASS_COUNTS}
SELECT model, 0 AS actual, 0 AS predicted, CAST(tn AS BIGINT) AS rows FROM counts
UNION ALL SELECT model, 0, 1, CAST(fp AS BIGINT) FROM counts
UNION ALL SELECT model, 1, 0, CAST(fn AS BIGINT) FROM counts
UNION ALL SELECT model, 1, 1, CAST(tp AS BIGINT) FROM counts"""

ACCURACY_SQL = f"WITH {_CLASS_COUNTS} SELECT model, {_r(_ratio('tp + tn', 'n'))} AS accuracy FROM counts"
PRECISION_SQL = f"WITH {_CLASS_COUNTS} SELECT model, {_r(_ratio('tp', 'tp + fp'))} AS precision FROM counts"
RECALL_SQL = f"WITH {_CLASS_COUNTS} SELECT model, {_r(_ratio('tp', 'tp + fn'))} AS recall FROM counts"

# Exact AUC: for each positive, the negatives with a lower score, ties half.
_AUC_CTE = """per_score AS (
  SELECT model, y_score, count_if(y_true = 1) AS pos, count_if(y_true = 0) AS neg
  FROM holdout_scores GROUP BY model, y_score
), running AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY y_score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
), auc AS (
  SELECT model,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN CAST(sum(pos * (2 * below + neg)) AS DOUBLE) / (2e0 * CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE))
         END AS roc_auc
  FROM running GROUP BY model
)"""

ROC_AUC_SQL = f"WITH {_AUC_CTE} SELECT model, {_r('roc_auc')} AS roc_auc FROM auc"

MODEL_COMPARISON_SQL = f"""WITH {_CLASS_COUNTS}, {_AUC_CTE}
SELECT c.model, {_r(_ratio('tp + tn', 'n'))} AS accuracy, {_r(_ratio('tp', 'tp + fp'))} AS precision,
       {_r(_ratio('tp', 'tp + fn'))} AS recall, {_r(_ratio('2 * tp', '2 * tp + fp + fn'))} AS f1,
       {_r('a.roc_auc')} AS roc_auc
FROM counts c JOIN auc a USING (model)"""

_P0, _R0, _F0 = _ratio("tn", "tn + fn"), _ratio("tn", "tn + fp"), _ratio("2 * tn", "2 * tn + fn + fp")
_P1, _R1, _F1 = _ratio("tp", "tp + fp"), _ratio("tp", "tp + fn"), _ratio("2 * tp", "2 * tp + fp + fn")


def _weighted(a: str, b: str) -> str:
    return _ratio(f"({a}) * (tn + fp) + ({b}) * (tp + fn)", "n")


CLASSIFICATION_REPORT_SQL = f"""WITH {_CLASS_COUNTS}
SELECT model, 'Under 30 min' AS row_label, {_r(_P0)} AS precision, {_r(_R0)} AS recall, {_r(_F0)} AS f1_score,
       CAST(tn + fp AS BIGINT) AS support FROM counts
UNION ALL SELECT model, '30+ min', {_r(_P1)}, {_r(_R1)}, {_r(_F1)}, CAST(tp + fn AS BIGINT) FROM counts
UNION ALL SELECT model, 'accuracy', NULL, NULL, {_r(_ratio('tp + tn', 'n'))}, CAST(n AS BIGINT) FROM counts
UNION ALL SELECT model, 'macro avg', {_r(f'(({_P0}) + ({_P1})) / 2')}, {_r(f'(({_R0}) + ({_R1})) / 2')},
       {_r(f'(({_F0}) + ({_F1})) / 2')}, CAST(n AS BIGINT) FROM counts
UNION ALL SELECT model, 'weighted avg', {_r(_weighted(_P0, _P1))}, {_r(_weighted(_R0, _R1))},
       {_r(_weighted(_F0, _F1))}, CAST(n AS BIGINT) FROM counts"""

COEFFICIENT_SUMMARY_SQL = """WITH t AS (
  SELECT CASE WHEN level IS NULL THEN feature ELSE feature || '_' || level END AS feature, coefficient
  FROM model_terms WHERE feature <> 'intercept'
)
SELECT CAST(row_number() OVER (ORDER BY abs(coefficient) DESC, feature COLLATE "C") AS INTEGER) AS rank,
       feature, coefficient, abs(coefficient) AS absolute_coefficient,
       CASE WHEN coefficient >= 0 THEN 'Higher long-trip risk' ELSE 'Lower long-trip risk' END AS direction
FROM t"""

TOP_COEFFICIENTS_SQL = f"SELECT * FROM ({COEFFICIENT_SUMMARY_SQL}) WHERE rank <= 15"

# Scoring with the exported terms: numeric terms as arithmetic, categorical
# terms by level match, else by membership in the pooled level's list.
def _term_score_cte(x_select: str) -> str:
    """Scoring CTEs over ``x`` (rid, carried columns and the ten inputs); ends in ``scored``."""
    return f"""num AS (
  SELECT * FROM model_terms
  WHERE feature IN ('trip_distance', 'passenger_count', 'pickup_hour', 'pickup_dayofweek', 'is_weekend',
                    'airport_trip')
), cat AS (
  SELECT * FROM model_terms WHERE feature IN ('VendorID', 'RatecodeID', 'PULocationID', 'DOLocationID')
), fills AS (SELECT feature, level AS fill_level FROM cat WHERE is_fill),
x AS ({x_select}), nums AS (
  SELECT rid, 'trip_distance' AS feature, CAST(trip_distance AS DOUBLE) AS v FROM x
  UNION ALL SELECT rid, 'passenger_count', CAST(passenger_count AS DOUBLE) FROM x
  UNION ALL SELECT rid, 'pickup_hour', CAST(pickup_hour AS DOUBLE) FROM x
  UNION ALL SELECT rid, 'pickup_dayofweek', CAST(pickup_dayofweek AS DOUBLE) FROM x
  UNION ALL SELECT rid, 'is_weekend', CAST(is_weekend AS DOUBLE) FROM x
  UNION ALL SELECT rid, 'airport_trip', CAST(airport_trip AS DOUBLE) FROM x
), cats AS (
  SELECT rid, 'VendorID' AS feature, VendorID AS v FROM x
  UNION ALL SELECT rid, 'RatecodeID', RatecodeID FROM x
  UNION ALL SELECT rid, 'PULocationID', PULocationID FROM x
  UNION ALL SELECT rid, 'DOLocationID', DOLocationID FROM x
), num_part AS (
  SELECT n.rid,
         sum(coalesce(t.coefficient * (coalesce(n.v, t.fill_number) - coalesce(t.center, 0e0))
                      / CASE WHEN coalesce(t.scale, 1e0) = 0 THEN 1e0 ELSE coalesce(t.scale, 1e0) END, 0e0)) AS z
  FROM nums n JOIN num t USING (feature) GROUP BY n.rid
), cat_filled AS (
  SELECT c.rid, c.feature, coalesce(c.v, f.fill_level) AS v FROM cats c LEFT JOIN fills f USING (feature)
), cat_part AS (
  SELECT c.rid,
         sum(coalesce(own.coefficient,
                      (SELECT p.coefficient FROM cat p
                       WHERE p.feature = c.feature AND p.level = 'infrequent' AND list_contains(p.members, c.v)),
                      0e0)) AS z
  FROM cat_filled c LEFT JOIN cat own ON own.feature = c.feature AND own.level = c.v
  GROUP BY c.rid
), scored AS (
  SELECT x.*,
         1e0 / (1e0 + exp(-((SELECT sum(coefficient) FROM model_terms WHERE feature = 'intercept')
                           + coalesce(n.z, 0e0) + coalesce(c.z, 0e0)))) AS probability
  FROM x LEFT JOIN num_part n USING (rid) LEFT JOIN cat_part c USING (rid)
)"""


_TERM_SCORE_CTE = _term_score_cte(
    "SELECT row_number() OVER () AS rid, trip_id, long_trip, trip_distance, passenger_count, pickup_hour, "
    "pickup_dayofweek, is_weekend, airport_trip, VendorID, RatecodeID, PULocationID, DOLocationID FROM clean"
)

PREDICT_CLASS_AND_PROBABILITY_SQL = CLEAN_CTE.rstrip() + ", " + _TERM_SCORE_CTE + """
SELECT trip_id, long_trip, probability, CAST(probability > 5e-1 AS INTEGER) AS predicted_class FROM scored"""

ZONE_LONG_TRIP_RATE_SQL = CLEAN_CTE + """
SELECT PULocationID AS zone, CAST(count(*) AS BIGINT) AS trips, CAST(sum(long_trip) AS BIGINT) AS long_trips,
       CAST(sum(long_trip) AS DOUBLE) / count(*) AS long_trip_rate,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM clean) AS share_of_trips
FROM clean GROUP BY PULocationID"""

WEEKDAY_HOUR_LONG_TRIP_RATE_SQL = CLEAN_CTE + """
SELECT pickup_dayofweek, pickup_hour, CAST(count(*) AS BIGINT) AS trips, avg(long_trip) AS long_trip_rate
FROM clean GROUP BY pickup_dayofweek, pickup_hour"""

PROBABILITY_CALIBRATION_SQL = CLEAN_CTE.rstrip() + ", " + _TERM_SCORE_CTE + """, binned AS (
  SELECT CAST(least(floor(probability * 10e0), 9) AS INTEGER) AS bin, probability, long_trip FROM scored
)
SELECT bin, bin / 10e0 AS bin_lo, (bin + 1) / 10e0 AS bin_hi, CAST(count(*) AS BIGINT) AS rows,
       avg(probability) AS mean_probability, avg(CAST(long_trip AS DOUBLE)) AS observed_rate
FROM binned GROUP BY bin"""

_CLEAN_ROWS = "(r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8 AND r9)"

EVALUATE_EXPORTED_MODEL_SQL = CLEAN_CTE.rstrip() + ", " + _TERM_SCORE_CTE + f""", preds AS (
  SELECT long_trip AS y_true, CAST(probability > 5e-1 AS INTEGER) AS y_pred, probability AS y_score FROM scored
), counts AS (
  SELECT count_if(y_true = 1 AND y_pred = 1) AS tp, count_if(y_true = 1 AND y_pred = 0) AS fn,
         count_if(y_true = 0 AND y_pred = 1) AS fp, count_if(y_true = 0 AND y_pred = 0) AS tn, count(*) AS n
  FROM preds
), per_score AS (
  SELECT y_score, count_if(y_true = 1) AS pos, count_if(y_true = 0) AS neg FROM preds GROUP BY y_score
), running AS (
  SELECT *, coalesce(sum(neg) OVER (ORDER BY y_score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
), auc AS (
  SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN CAST(sum(pos * (2 * below + neg)) AS DOUBLE) / (2e0 * CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE))
         END AS roc_auc
  FROM running
)
SELECT CAST(n AS BIGINT) AS n, {_r(_ratio('tp + tn', 'n'))} AS accuracy, {_r(_ratio('tp', 'tp + fp'))} AS precision,
       {_r(_ratio('tp', 'tp + fn'))} AS recall, {_r(_ratio('2 * tp', '2 * tp + fp + fn'))} AS f1,
       {_r('roc_auc')} AS roc_auc
FROM counts, auc"""

AUDIT_WITH_SAMPLE_SQL = (
    "WITH" + TRIP_FLAGS_CTE + f", counts AS (SELECT {_COUNTS} FROM flagged)\n" + "\nUNION ALL\n".join(_AUDIT_ROWS)
    + "\nUNION ALL\n"
    + _audit_select("kept_9", "120000", "13_model_sample", "Drew an exact-size random sample of clean trips for modelling.")
    + " WHERE 120000 < kept_9"
)

# Accepted pickup text: YYYY-MM-DD, optionally a space or T and HH:MM[:SS[.f{1,6}]].
_PICKUP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?$"


def _group(i: int) -> str:
    return f"regexp_extract(_x, '{_PICKUP_PATTERN}', {i})"


REQUESTS_CTE = f"""WITH trimmed AS (
  SELECT *, regexp_replace(pickup_datetime, '^[ \t]+|[ \t]+$', '', 'g') AS _x FROM trip_requests
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(_x, '{_PICKUP_PATTERN}') THEN try_strptime(
           {_group(1)} || '-' || {_group(2)} || '-' || {_group(3)} || ' ' ||
           coalesce(nullif({_group(4)}, ''), '00') || ':' || coalesce(nullif({_group(5)}, ''), '00') || ':' ||
           coalesce(nullif({_group(6)}, ''), '00') || '.' || rpad({_group(7)}, 6, '0'),
           '%Y-%m-%d %H:%M:%S.%f') END AS pickup_ts
  FROM trimmed
), features AS (
  SELECT trip_number,
         CASE WHEN lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE trip_distance END AS trip_distance,
         CAST(passenger_count AS BIGINT) AS passenger_count,
         CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
         CAST(isodow(pickup_ts) - 1 AS INTEGER) AS pickup_dayofweek,
         CAST(isodow(pickup_ts) - 1 IN (5, 6) AS INTEGER) AS is_weekend,
         CAST(coalesce(pu_location_id IN (1, 132, 138) OR do_location_id IN (1, 132, 138), false) AS INTEGER)
           AS airport_trip,
         CAST(vendor_id AS VARCHAR) AS VendorID, CAST(ratecode_id AS VARCHAR) AS RatecodeID,
         CAST(pu_location_id AS VARCHAR) AS PULocationID, CAST(do_location_id AS VARCHAR) AS DOLocationID
  FROM parsed
)"""

PARSE_PICKUP_TEXT_SQL = REQUESTS_CTE + "\nSELECT trip_number, pickup_datetime, pickup_ts FROM parsed"

REQUEST_FEATURES_SQL = REQUESTS_CTE + "\nSELECT * FROM features"

_REQUEST_SCORES = REQUESTS_CTE + ", " + _term_score_cte("SELECT trip_number AS rid, * FROM features") + """, labelled AS (
  SELECT rid AS trip_number,
         CASE WHEN probability > 5e-1 THEN 'Long trip: 30 minutes or more' ELSE 'Short trip: under 30 minutes' END
           AS prediction_label,
         CAST(probability > 5e-1 AS INTEGER) AS predicted_long_trip_class,
         floor(probability * 1e4 + 5e-1) / 1e4 AS long_trip_probability,
         printf('%.2f%%', probability * 100e0) AS long_trip_probability_percent
  FROM scored
)"""

SCORE_TRIPS_SQL = _REQUEST_SCORES + "\nSELECT * FROM labelled"

SCORE_TRIP_REQUESTS_SQL = _REQUEST_SCORES + """
SELECT r.trip_number, r.pickup_datetime, r.trip_distance, r.passenger_count, r.vendor_id, r.ratecode_id,
       r.pu_location_id, r.do_location_id, l.prediction_label, l.predicted_long_trip_class,
       l.long_trip_probability, l.long_trip_probability_percent
FROM trip_requests r JOIN labelled l USING (trip_number)"""

_NUMERIC = ("trip_distance", "passenger_count", "pickup_hour", "pickup_dayofweek", "is_weekend", "airport_trip")

IMPUTE_MEDIAN_SQL = (
    CLEAN_CTE.rstrip()
    + ", medians AS (SELECT "
    + ", ".join(f"median(CAST({n} AS DOUBLE)) AS {n}" for n in _NUMERIC)
    + " FROM clean), "
    + REQUESTS_CTE.replace("WITH ", "", 1)
    + "\nSELECT f.trip_number, "
    + ", ".join(f"coalesce(CAST(f.{n} AS DOUBLE), m.{n}) AS {n}" for n in _NUMERIC)
    + " FROM features f, medians m"
)

_CATEGORICAL = ("VendorID", "RatecodeID", "PULocationID", "DOLocationID")

_MODES_CTE = (
    "pairs AS ("
    + " UNION ALL ".join(f"SELECT '{n}' AS feature, {n} AS value FROM clean" for n in _CATEGORICAL)
    + """), counts AS (SELECT feature, value, count(*) AS n FROM pairs GROUP BY 1, 2),
modes AS (
  SELECT feature, value AS mode FROM (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value COLLATE "C") AS rk
    FROM counts WHERE value IS NOT NULL
  ) WHERE rk = 1
)"""
)

IMPUTE_MODE_SQL = (
    CLEAN_CTE.rstrip() + ", " + _MODES_CTE + ", " + REQUESTS_CTE.replace("WITH ", "", 1)
    + "\nSELECT f.trip_number, "
    + ", ".join(f"coalesce(f.{n}, (SELECT mode FROM modes WHERE feature = '{n}')) AS {n}" for n in _CATEGORICAL)
    + " FROM features f"
)

ONE_HOT_ENCODE_SQL = (
    CLEAN_CTE.rstrip() + ", " + _MODES_CTE + """, filled AS (
  SELECT c.feature, coalesce(c.value, m.mode) AS value, c.n FROM counts c JOIN modes m USING (feature)
), merged AS (SELECT feature, value, sum(n) AS n FROM filled GROUP BY 1, 2),
vocab AS (
  SELECT feature, level, CAST(row_number() OVER (PARTITION BY feature ORDER BY level = 'infrequent', level COLLATE "C") - 1 AS INTEGER) AS slot
  FROM (SELECT DISTINCT feature, CASE WHEN n >= 50 THEN value ELSE 'infrequent' END AS level FROM merged)
), """
    + REQUESTS_CTE.replace("WITH ", "", 1)
    + ", cells AS ("
    + " UNION ALL ".join(
        f"SELECT trip_number, '{n}' AS feature, coalesce({n}, (SELECT mode FROM modes WHERE feature = '{n}')) AS v FROM features"
        for n in _CATEGORICAL
    )
    + """)
SELECT c.trip_number, c.feature,
       CASE WHEN f.n IS NULL THEN NULL WHEN f.n >= 50 THEN c.v ELSE 'infrequent' END AS level,
       v.slot
FROM cells c
LEFT JOIN merged f ON f.feature = c.feature AND f.value = c.v
LEFT JOIN vocab v ON v.feature = c.feature
                 AND v.level = CASE WHEN f.n IS NULL THEN NULL WHEN f.n >= 50 THEN c.v ELSE 'infrequent' END"""
)

ZONE_PAIR_LONG_TRIP_RATE_SQL = CLEAN_CTE + """, routes AS (
  SELECT PULocationID, DOLocationID, count(*) AS trips, sum(long_trip) AS long_trips
  FROM clean GROUP BY 1, 2
), pooled AS (
  SELECT CASE WHEN trips < 50 THEN 'other' ELSE PULocationID END AS pickup_zone,
         CASE WHEN trips < 50 THEN 'other' ELSE DOLocationID END AS dropoff_zone,
         CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(long_trips) AS BIGINT) AS long_trips
  FROM routes GROUP BY 1, 2
)
SELECT pickup_zone, dropoff_zone, trips, long_trips, CAST(long_trips AS DOUBLE) / trips AS long_trip_rate
FROM pooled"""
