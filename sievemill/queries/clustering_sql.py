"""DuckDB reference SQL for the clustering queries that use saved centroids."""

from sievemill.queries.inputs_sql import ASSIGNED_CTE, format_each
from sievemill.schemas import MEASURES

ASSIGN_TO_SAVED_CENTRES = f"""
WITH {ASSIGNED_CTE}
SELECT product_id, code, cluster_id AS prediction, distance FROM assigned
"""

PREVIEW_CLUSTER_RESULTS = f"""
WITH {ASSIGNED_CTE}
SELECT cluster_id AS prediction, product_id, {format_each(MEASURES, "filled[{1}] AS {0}")}
FROM assigned ORDER BY product_id LIMIT 20
"""

CLUSTER_PROFILES = f"""
WITH {ASSIGNED_CTE}
SELECT cluster_id, count(product_id) AS n_products, n_products / (SELECT count(*) FROM products) AS share,
       coalesce(sum(distance * distance), 0) AS within_ss, {format_each(MEASURES, "avg(filled[{1}]) AS {0}")}
FROM centres LEFT JOIN assigned USING (cluster_id) GROUP BY cluster_id
"""

CLUSTER_OUTLIERS = f"""
WITH {ASSIGNED_CTE}
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY distance DESC, product_id)::INT AS place,
       product_id, code, distance
FROM assigned QUALIFY place <= 10
"""

# Compute the silhouette score from its definition, using all pairwise squared distances.
CLUSTER_SILHOUETTE = f"""
WITH {ASSIGNED_CTE},
flat AS MATERIALIZED (SELECT product_id, cluster_id, {format_each(MEASURES, "z[{1}] AS z{1}")} FROM assigned),
to_clusters AS (
    SELECT p.product_id, p.cluster_id, q.cluster_id AS other_id,
           avg({format_each(MEASURES, "(p.z{1} - q.z{1}) * (p.z{1} - q.z{1})", " + ")}) AS mean_distance
    FROM flat p JOIN flat q ON p.product_id <> q.product_id GROUP BY ALL
),
sides AS (
    SELECT cluster_id, max(mean_distance) FILTER (other_id = cluster_id) AS a,
           min(mean_distance) FILTER (other_id <> cluster_id) AS b
    FROM to_clusters GROUP BY cluster_id, product_id
),
scores AS (SELECT cluster_id, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score FROM sides)
SELECT cluster_id, count(*) AS n_products, avg(score) AS silhouette,
       sum(sum(score)) OVER () / sum(count(*)) OVER () AS overall_silhouette
FROM scores GROUP BY cluster_id
"""

REFINE_SAVED_CENTRES = f"""
WITH RECURSIVE {ASSIGNED_CTE},
steps(n_rounds, cluster_id, centre, farthest) AS (
    SELECT 0, cluster_id, centre, 1::DOUBLE FROM centres
    UNION ALL
    SELECT n_rounds + 1, cluster_id, coalesce(mean, centre), max(list_distance(centre, coalesce(mean, centre))) OVER ()
    FROM steps LEFT JOIN (
        SELECT cluster_id, [{format_each(MEASURES, "avg(z[{1}])")}] AS mean
        FROM (SELECT z, arg_min(cluster_id, (list_distance(z, centre), cluster_id)) AS cluster_id
              FROM points, steps GROUP BY product_id, z)
        GROUP BY cluster_id
    ) USING (cluster_id)
    WHERE n_rounds < 20 AND farthest > 0.0001
),
refined AS (SELECT * FROM steps QUALIFY n_rounds = max(n_rounds) OVER ()),
nearest AS (
    SELECT product_id, arg_min(cluster_id, (list_distance(z, centre), cluster_id)) AS cluster_id
    FROM points, refined GROUP BY product_id
)
SELECT cluster_id, {format_each(MEASURES, "if(abs(centre[{1}]) < 1e-7, 0, centre[{1}]) AS {0}")},
       count(product_id) AS n_products, n_rounds
FROM refined LEFT JOIN nearest USING (cluster_id) GROUP BY cluster_id, centre, n_rounds
"""

STREAM_UPSERT_PRODUCT_CLUSTERS = f"""
WITH {ASSIGNED_CTE}
SELECT code, product_id, timezone('UTC', modified_at) AS modified_at, cluster_id AS prediction
FROM assigned WHERE code <> ''
QUALIFY row_number() OVER (PARTITION BY code ORDER BY modified_at DESC NULLS LAST, product_id DESC) = 1
"""
