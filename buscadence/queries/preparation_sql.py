"""DuckDB SQL for the splits and the fitted preprocessing."""

from buscadence.queries.bands_sql import USABLE_BANDS, finite_or_null_sql
from buscadence.settings import DEFAULTS

_NUMERIC = DEFAULTS.features.numeric
_CATEGORICAL = DEFAULTS.features.categorical


def _expand_template(
    template: str, columns: tuple[str, ...], separator: str = ", "
) -> str:
    return separator.join(template.replace("{}", name) for name in columns)


FEATURE_FRAME = f"""
SELECT band_id, feed_id, route_id, {_expand_template("(" + finite_or_null_sql("{}") + ")::DOUBLE AS {}", _NUMERIC)},
       {_expand_template("{}", _CATEGORICAL)}, headway_s
FROM ({USABLE_BANDS})
"""

SPLIT_BANDS = f"""
WITH frame AS ({FEATURE_FRAME}),
sides AS (
    SELECT feed_id, route_id,
           CASE WHEN row_number() OVER (ORDER BY md5('42:' || feed_id || ':' || route_id), feed_id, route_id)
                     <= ceil(count(*) OVER () / 4) THEN 'teste' ELSE 'treino' END AS split
    FROM (SELECT DISTINCT feed_id, route_id FROM frame)
)
SELECT * FROM frame JOIN sides USING (feed_id, route_id)
"""

GROUP_HOLDOUT = f"SELECT band_id, feed_id, route_id, split FROM ({SPLIT_BANDS})"

SPLIT_COUNTS = f"""
SELECT split, count(*) AS n_rows, count(DISTINCT (feed_id, route_id)) AS n_routes,
       count(*) / sum(count(*)) OVER () AS row_share,
       count(DISTINCT (feed_id, route_id)) FILTER (n_sides > 1) AS n_shared_routes
FROM (SELECT *, count(DISTINCT split) OVER (PARTITION BY feed_id, route_id) AS n_sides FROM ({SPLIT_BANDS}))
GROUP BY split
"""

GROUP_K_FOLD = f"""
WITH RECURSIVE training AS (SELECT * FROM ({SPLIT_BANDS}) WHERE split = 'treino'),
routes AS (
    SELECT feed_id, route_id, count(*) AS size, row_number() OVER (ORDER BY count(*) DESC, feed_id, route_id) AS turn
    FROM training GROUP BY feed_id, route_id
),
dealt AS (
    SELECT 0::BIGINT AS turn, NULL::INT AS fold, [0, 0, 0, 0, 0]::BIGINT[] AS loads
    UNION ALL
    SELECT turn, lightest - 1, [loads[i] + CASE WHEN i = lightest THEN size ELSE 0 END FOR i IN [1, 2, 3, 4, 5]]
    FROM (
        SELECT routes.turn, size, loads, list_position(loads, list_min(loads)) AS lightest
        FROM dealt JOIN routes ON routes.turn = dealt.turn + 1
    )
)
SELECT band_id, feed_id, route_id, fold FROM training JOIN routes USING (feed_id, route_id) JOIN dealt USING (turn)
"""

IMPUTE_MEDIAN = f"""
WITH bands AS ({SPLIT_BANDS}),
medians AS (SELECT {_expand_template("median({}) AS {}", _NUMERIC)} FROM bands WHERE split = 'treino')
SELECT band_id, split, {_expand_template("coalesce(bands.{}, medians.{}, 0) AS {}", _NUMERIC)} FROM bands, medians
"""

STANDARDIZE = f"""
WITH filled AS ({IMPUTE_MEDIAN}),
scales AS (
    SELECT {_expand_template("avg({}) AS {}_mean, if(min({}) = max({}), 1, stddev_pop({})) AS {}_sd", _NUMERIC)}
    FROM filled WHERE split = 'treino'
)
SELECT band_id, split, {_expand_template("({} - {}_mean) / {}_sd AS {}", _NUMERIC)} FROM filled, scales
"""

_LEVELS_TEMPLATE = (
    "SELECT '{}' AS feature, coalesce({}, 'desconhecido') AS level FROM training"
)

CATEGORY_LEVELS = f"""
WITH training AS (SELECT * FROM ({SPLIT_BANDS}) WHERE split = 'treino'),
counts AS (
    SELECT feature, level, count(*) AS n_rows, count(*) < 20 AS pooled
    FROM ({_expand_template(_LEVELS_TEMPLATE, _CATEGORICAL, " UNION ALL ")}) GROUP BY feature, level
)
SELECT *, CASE WHEN pooled THEN count(*) FILTER (NOT pooled) OVER (PARTITION BY feature)
               ELSE row_number() OVER (PARTITION BY feature, pooled ORDER BY level) - 1 END::INT AS slot
FROM counts
"""

_VOCABULARY_TEMPLATE = """
map(list(level) FILTER (feature = '{}'), list(slot) FILTER (feature = '{}')) AS {}_slots,
max(slot) FILTER (feature = '{}' AND pooled) AS {}_pool, max(slot) FILTER (feature = '{}') + 1 AS {}_width
"""
_VOCABULARIES = f"SELECT {_expand_template(_VOCABULARY_TEMPLATE, _CATEGORICAL)} FROM ({CATEGORY_LEVELS})"
_ONE_HOT_TEMPLATE = """
[(i = coalesce({}_slots[coalesce({}::VARCHAR, 'desconhecido')], {}_pool, -1))::INT FOR i IN range({}_width)]
"""

ONE_HOT_INFREQUENT = f"""
SELECT proposal_id, {_expand_template(_ONE_HOT_TEMPLATE + " AS {}", _CATEGORICAL)} FROM band_proposals, ({_VOCABULARIES})
"""

FEATURE_VECTORS = f"""
SELECT band_id, scaled.split,
       [{_expand_template("scaled.{}", _NUMERIC)}] || flatten([{_expand_template(_ONE_HOT_TEMPLATE, _CATEGORICAL)}])::DOUBLE[] AS features,
       ln(headway_s) AS log_headway
FROM ({STANDARDIZE}) AS scaled JOIN band_history USING (band_id), ({_VOCABULARIES})
"""
