"""DuckDB reference queries for the experiment jobs. P-values are computed by numerically integrating the PDFs."""

from feedgauge.plans.common_sql import CTR, WITH_LOGS, units

_UNITS = f"{WITH_LOGS}, {units()}"


def _two_sided_p_value(density: str, lower_bound: str) -> str:
    """Build SQL for twice the upper-tail integral of ``density``, using the trapezoid rule in ln(x - lower_bound)."""
    density_expr = density.format(x=f"({lower_bound} + exp(i / 20))")
    return (
        f"2 * list_sum([{density_expr} * exp(i / 20) / 20 FOR i IN range(-800, 801)])"
    )


_STUDENT_T_PDF = "exp(lgamma((df + 1) / 2) - lgamma(df / 2) - (df + 1) / 2 * ln(1 + {x} ^ 2 / df)) / sqrt(df * pi())"
_NORMAL_PDF = "exp(-({x} ^ 2) / 2) / sqrt(2 * pi())"
_SAMPLE_STATS = """count(value) FILTER (is_control) AS n_control, count(value) FILTER (is_test) AS n_test,
    avg(value) FILTER (is_control) AS mean_control, avg(value) FILTER (is_test) AS mean_test"""
_REJECT_FLAG = "coalesce(p_value < 0.05, false) AS reject"


def _welch(keys: str) -> str:
    """Build SQL for Welch's t-test on the ``observations`` table, grouped by ``keys``."""
    return f"""
SELECT *, {_two_sided_p_value(_STUDENT_T_PDF, "abs(t)")} AS p_value, {_REJECT_FLAG}
FROM (
    SELECT {keys}, n_control, n_test, mean_control, mean_test,
           CASE WHEN a + b > 1e-28 THEN (mean_control - mean_test) / sqrt(a + b) END AS t,
           CASE WHEN a + b > 1e-28 THEN (a + b) ^ 2 / (a ^ 2 / (n_control - 1) + b ^ 2 / (n_test - 1)) END AS df
    FROM (
        SELECT {keys}, {_SAMPLE_STATS}, var_samp(value) FILTER (is_control) / n_control AS a,
               var_samp(value) FILTER (is_test) / n_test AS b
        FROM observations GROUP BY {keys}
    )
)"""


def _mann_whitney(keys: str) -> str:
    """Build SQL for the Mann-Whitney U test on the ``observations`` table, grouped by ``keys``, using pooled midranks."""
    return f"""
SELECT *, CASE WHEN z <= 0 THEN 1 ELSE {_two_sided_p_value(_NORMAL_PDF, "z")} END AS p_value, {_REJECT_FLAG}
FROM (
    SELECT {keys}, n_control, n_test, mean_control, mean_test,
           CASE WHEN pairs > 0 THEN ranks - n_control * (n_control + 1) / 2 END AS u,
           CASE WHEN kinds > 1
                THEN (abs(u - pairs / 2) - 0.5) / sqrt(pairs / 12 * (n + 1 - ties / n / (n - 1))) END AS z
    FROM (
        SELECT {keys}, {_SAMPLE_STATS}, n_control * n_test AS pairs, count(value) AS n, count(DISTINCT value) AS kinds,
               sum(lowest_rank + (tied - 1) / 2) FILTER (is_control AND value IS NOT NULL) AS ranks,
               sum(tied * tied - 1) FILTER (value IS NOT NULL) AS ties
        FROM (
            SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY value NULLS LAST) AS lowest_rank,
                   count(*) OVER (PARTITION BY {keys}, value) AS tied
            FROM (
                SELECT {keys}, CASE WHEN is_control THEN value END AS value, true AS is_control, false AS is_test
                FROM observations
                UNION ALL SELECT {keys}, value, false, true FROM observations WHERE is_test
            )
        ) GROUP BY {keys}
    )
)"""


# The five primes of the XXH64 specification.
_PRIME_1 = "11400714785074694791::UHUGEINT"
_PRIME_2 = "14029467366897019727::UHUGEINT"
_PRIME_3 = "1609587929392839161::UHUGEINT"
_PRIME_4 = "9650029242287828579::UHUGEINT"
_PRIME_5 = "2870177450012600261::UHUGEINT"
_UINT64_MODULUS = f"{2**64}::UHUGEINT"


def _rotate_left(value: str, bits: int) -> str:
    return f"({value} * {2**bits}::UHUGEINT % {_UINT64_MODULUS} + {value} // {2 ** (64 - bits)}::UHUGEINT)"


def _xor_shift_right(value: str, bits: int) -> str:
    return f"xor({value}, {value} // {2**bits}::UHUGEINT)"


USER_HASHES = f"""
user_hashes AS (
    SELECT user_id, ((user_id::HUGEINT + {2**64}) % {2**64})::UHUGEINT * {_PRIME_2} % {_UINT64_MODULUS} AS lane,
           xor({_PRIME_5} + 8::UHUGEINT, {_rotate_left("lane", 31)} * {_PRIME_1} % {_UINT64_MODULUS}) AS mixed,
           ({_rotate_left("mixed", 27)} * {_PRIME_1} + {_PRIME_4}) % {_UINT64_MODULUS} AS merged,
           {_xor_shift_right("merged", 33)} * {_PRIME_2} % {_UINT64_MODULUS} AS spread,
           {_xor_shift_right("spread", 29)} * {_PRIME_3} % {_UINT64_MODULUS} AS spread_again,
           ({_xor_shift_right("spread_again", 32)} % 50::UHUGEINT)::INT AS bucket_no
    FROM (SELECT DISTINCT user_id FROM feed)
)"""

_BUCKETS = f"""{USER_HASHES},
buckets AS (
    SELECT experiment_id, exp_group, is_control, is_test, bucket_no, count(*) AS users, sum(views)::BIGINT AS views,
           sum(likes)::BIGINT AS likes, sum(likes) / nullif(sum(views), 0) AS bucket_ctr,
           list(ctr ORDER BY ctr NULLS LAST)[floor(0.9 * count(ctr))::BIGINT + 1] AS ctr9
    FROM units JOIN user_hashes USING (user_id) GROUP BY ALL
)"""

_SMOOTHED = """
smoothed AS (
    SELECT *, (likes + 5 * (sum(likes) OVER own / nullif(sum(views) OVER own, 0))) / (views + 5) AS smoothed_own,
           (likes + 5 * (sum(likes) FILTER (is_control) OVER whole
                         / nullif(sum(views) FILTER (is_control) OVER whole, 0))) / (views + 5) AS smoothed_control
    FROM units WINDOW own AS (PARTITION BY experiment_id, exp_group), whole AS (PARTITION BY experiment_id)
)"""


def _unpivot(
    table: str,
    value_cols: dict[str, str],
    label_col: str = "metric",
    catalog: str = "experiments",
) -> str:
    return f"""SELECT experiment_id, exp_group, is_control, is_test, unnest({list(value_cols)}) AS {label_col},
        unnest([{", ".join(value_cols.values())}])::DOUBLE AS value
    FROM {catalog} LEFT JOIN {table} USING (experiment_id)"""


def _welch_and_mann_whitney(welch_metrics: list[str], rank_metrics: list[str]) -> str:
    select_list = "metric, n_control, n_test, mean_control, mean_test, {} AS statistic, p_value, reject"
    return f"""
SELECT experiment_id, 'welch' AS method, {select_list.format("t")}
FROM ({_welch("experiment_id, metric")}) WHERE metric IN {welch_metrics}
UNION ALL SELECT experiment_id, 'mann_whitney', {select_list.format("u")}
FROM ({_mann_whitney("experiment_id, metric")}) WHERE metric IN {rank_metrics}
"""


def _histogram(table: str, value_col: str, bins: int) -> str:
    return f"""
SELECT experiment_id, exp_group, bin_no, lo + bin_no * (hi - lo) / {bins} AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / {bins} AS bin_high, count(*) AS users
FROM (
    SELECT *, min({value_col}) OVER whole AS lo, max({value_col}) OVER whole AS hi,
           CASE WHEN hi = lo THEN 0
                ELSE least(floor(({value_col} - lo) / (hi - lo) * {bins}), {bins - 1}) END::INT AS bin_no
    FROM {table} WHERE {value_col} IS NOT NULL WINDOW whole AS (PARTITION BY experiment_id)
) GROUP BY ALL
"""


_USER_VALUES = f"observations AS ({_unpivot('units', {'ctr': 'ctr', 'likes': 'likes', 'views': 'views'})})"
_BUCKET_VALUES = {"bucket_ctr": "bucket_ctr", "ctr9": "ctr9"}

USER_CTR = (
    f"{_UNITS} SELECT experiment_id, exp_group, user_id, views, likes, ctr FROM units"
)
SMOOTHED_CTR = f"{_UNITS}, {_SMOOTHED} SELECT * EXCLUDE (is_control, is_test, last_time) FROM smoothed"
BUCKET_METRICS = (
    f"{_UNITS}, {_BUCKETS} SELECT * EXCLUDE (is_control, is_test) FROM buckets"
)
CTR_HISTOGRAM = f"{_UNITS} {_histogram('units', 'ctr', 100)}"
SMOOTHED_CTR_HISTOGRAM = (
    f"{_UNITS}, {_SMOOTHED} {_histogram('smoothed', 'smoothed_own', 50)}"
)
WELCH_TTEST = f"{_UNITS}, {_USER_VALUES} {_welch('experiment_id, metric')}"

MANN_WHITNEY = f"""{_UNITS}, {_USER_VALUES}
SELECT * EXCLUDE (mean_control, mean_test) FROM ({_mann_whitney("experiment_id, metric")})
"""

SMOOTHED_CTR_TEST = f"""{_UNITS}, {_SMOOTHED},
observations AS ({_unpivot("smoothed", {"own": "smoothed_own", "control": "smoothed_control"}, "smoothing")})
{_welch("experiment_id, smoothing")}
"""

BUCKET_TESTS = f"""{_UNITS}, {_BUCKETS}, observations AS ({_unpivot("buckets", _BUCKET_VALUES)})
{_welch_and_mann_whitney(["bucket_ctr"], ["bucket_ctr", "ctr9"])}
"""

AB_TEST_REPORT = f"""{WITH_LOGS},
trial AS (
    SELECT 0 AS experiment_id, DATE '2024-10-25' AS start_date, DATE '2024-10-31' AS end_date,
           1 AS control_group, 2 AS test_group
), {units("trial")}, {_BUCKETS}, {_SMOOTHED},
observations AS (
    {_unpivot("smoothed", {"ctr": "ctr", "smoothed_ctr": "smoothed_control"}, catalog="trial")}
    UNION ALL {_unpivot("buckets", _BUCKET_VALUES, catalog="trial")}
)
SELECT * EXCLUDE (experiment_id)
FROM ({_welch_and_mann_whitney(["ctr", "smoothed_ctr", "bucket_ctr"], ["ctr", "bucket_ctr", "ctr9"])})
"""

EXPERIMENT_GROUP_SUMMARY = f"""{_UNITS}
SELECT u.experiment_id, u.exp_group, count(*) AS users, count(u.ctr) AS users_with_views,
       count(other.user_id) AS shared_users, sum(u.views)::BIGINT AS views, sum(u.likes)::BIGINT AS likes,
       sum(u.likes) / nullif(sum(u.views), 0) AS global_ctr, avg(u.ctr) AS mean_ctr, var_pop(u.ctr) AS var_ctr,
       stddev_samp(u.ctr) AS std_ctr
FROM units u LEFT JOIN units other
  ON u.experiment_id = other.experiment_id AND u.user_id = other.user_id AND u.exp_group <> other.exp_group
GROUP BY ALL
"""

CTR_QUANTILES = f"""{_UNITS}, {_USER_VALUES}
SELECT experiment_id, exp_group, metric, percentile, users, ordered[percentile * users // 100 + 1] AS value
FROM (
    SELECT experiment_id, exp_group, metric, count(*) AS users, list(value ORDER BY value) AS ordered
    FROM observations WHERE metric <> 'likes' AND value IS NOT NULL GROUP BY ALL
), unnest([25, 50, 75, 90, 99]) AS wanted(percentile)
"""

CTR_MIDRANKS = f"""{_UNITS}
SELECT experiment_id, exp_group, user_id, ctr, count(*) OVER (PARTITION BY experiment_id, ctr) AS tied_users,
       rank() OVER (PARTITION BY experiment_id ORDER BY ctr) + (tied_users - 1) / 2 AS midrank
FROM units WHERE views > 0
"""

EXPERIMENT_SEGMENT_TESTS = f"""{_UNITS},
observations AS (
    SELECT experiment_id, dimension, dimension_value, is_control, is_test, user_id, {CTR} AS value
    FROM (
        SELECT *, unnest(['os', 'gender', 'source', 'country']) AS dimension,
               unnest([os, gender::VARCHAR, source, country]) AS dimension_value
        FROM assigned
    ) GROUP BY ALL
) {_welch("experiment_id, dimension, dimension_value")}
"""

EXPERIMENT_DAILY_MONITOR = f"""{_UNITS},
observations AS (
    SELECT experiment_id, through_date, is_control, is_test, user_id, {CTR} AS value
    FROM assigned JOIN (SELECT DISTINCT experiment_id, event_date AS through_date FROM assigned) USING (experiment_id)
    WHERE event_date <= through_date GROUP BY ALL
) {_welch("experiment_id, through_date")}
"""

EXPERIMENT_DISTRIBUTIONS = f"""{_UNITS}, {_BUCKETS},
samples AS (
    SELECT experiment_id, exp_group, metric, value
    FROM ({_unpivot("units", {"ctr": "ctr"})} UNION ALL {_unpivot("buckets", _BUCKET_VALUES)}) WHERE value IS NOT NULL
), ranges AS (
    SELECT experiment_id, exp_group, metric, list(value) AS sample, min(value) AS lo, max(value) AS hi, count(*) AS n,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
           least(2 * sqrt(n), (hi - lo) * n ^ (1 / 3) / nullif(2 * iqr, 0)) AS by_spread,
           CASE WHEN hi = lo THEN 1 WHEN metric = 'bucket_ctr' THEN 10
                ELSE ceil(greatest(log2(n) + 1, by_spread) - 1e-9) END::INT AS bins
    FROM samples GROUP BY experiment_id, exp_group, metric
)
SELECT experiment_id, exp_group, metric, bin_no, bins, lo + bin_no * (hi - lo) / bins AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / bins AS bin_high,
       len([v FOR v IN sample IF least(floor((v - lo) / nullif(hi - lo, 0) * bins), bins - 1) = bin_no]) AS frequency
FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM ranges)
"""

EXPERIMENT_VALIDITY_CHECK = f"""{_UNITS},
observations AS (
    SELECT experiment_id, exp_group = control_group AS is_control, exp_group = test_group AS is_test, {CTR} AS value
    FROM feed JOIN experiments
      ON exp_group IN (control_group, test_group) AND event_date BETWEEN start_date - 7 AND start_date - 1
    GROUP BY experiment_id, is_control, is_test, user_id
), sizes AS (
    SELECT experiment_id, count(*) FILTER (is_control) AS n_control, count(*) FILTER (is_test) AS n_test,
           abs(n_control - n_test) / nullif(sqrt(n_control + n_test), 0) AS z
    FROM experiments LEFT JOIN units USING (experiment_id) GROUP BY experiment_id
)
SELECT experiment_id, s.n_control, s.n_test, {_two_sided_p_value(_NORMAL_PDF, "z")} AS split_p, mean_control AS aa_control,
       mean_test AS aa_test, p_value AS aa_p,
       (
           SELECT count(*) FROM experiments o
           WHERE o.experiment_id <> e.experiment_id
             AND greatest(o.start_date, e.start_date) <= least(o.end_date, e.end_date)
             AND list_has_any([o.control_group, o.test_group], [e.control_group, e.test_group])
       ) AS clashes,
       coalesce(split_p >= 0.05 AND aa_p >= 0.05, false) AS is_balanced
FROM experiments e JOIN sizes s USING (experiment_id) LEFT JOIN ({_welch("experiment_id")}) USING (experiment_id)
"""

RECOMMENDER_DIAGNOSIS = f"""{_UNITS},
post_views AS (
    SELECT experiment_id, exp_group, count(DISTINCT (user_id, time)) AS n, count(DISTINCT user_id) AS pairs,
           row_number() OVER (own ORDER BY n DESC) <= ceil(count(*) OVER own / 100) AS is_top
    FROM assigned WHERE action = 'view' AND post_id IS NOT NULL GROUP BY experiment_id, exp_group, post_id
    WINDOW own AS (PARTITION BY experiment_id, exp_group)
), exposure AS (
    SELECT experiment_id, exp_group, sum(n)::BIGINT AS views, count(*) AS posts,
           1 - sum(pairs) / sum(n) AS repeat_share, sum(n) FILTER (is_top) / sum(n) AS top_share
    FROM post_views GROUP BY ALL
), audiences AS (
    SELECT experiment_id, exp_group, count(*) AS users,
           CASE WHEN max(end_date) + 7 < (SELECT max(event_date) FROM feed)
                THEN count(*) FILTER (gone) END AS gone_users
    FROM (
        SELECT *, NOT EXISTS (
            FROM feed f WHERE f.user_id = u.user_id AND f.event_date BETWEEN end_date + 1 AND end_date + 7
        ) AS gone
        FROM units u JOIN experiments USING (experiment_id)
    ) GROUP BY experiment_id, exp_group
)
SELECT experiment_id, exp_group, users, coalesce(views, 0) AS views, coalesce(posts, 0) AS posts, repeat_share,
       top_share, gone_users
FROM audiences LEFT JOIN exposure USING (experiment_id, exp_group)
"""
