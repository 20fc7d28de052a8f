"""DuckDB SQL for the median baseline. The other models can't be expressed in SQL and are tested against NumPy or by accuracy."""

from buscadence.queries.preparation_sql import SPLIT_BANDS

MEDIAN_BASELINE = f"""
WITH bands AS ({SPLIT_BANDS})
SELECT split, count(*) AS n_rows, predicted_s, avg(abs(headway_s - predicted_s)) AS mae_s
FROM bands, (SELECT median(headway_s) AS predicted_s FROM bands WHERE split = 'treino')
GROUP BY split, predicted_s
"""
