"""DuckDB reference SQL for the queries on the deployed segments."""

from riskloom.queries.features_sql import CUSTOMER_RFMS, NORMALIZE_RFMS
from riskloom.queries.shared_sql import format_each
from riskloom.schema import RFMS_COLUMNS

_SQUARED_DISTANCE = format_each("pow(p.{0} - c.{0}, 2)", RFMS_COLUMNS, " + ")

NEAREST_CENTRE = f"""(
    SELECT first(c.cluster_no ORDER BY {_SQUARED_DISTANCE}, c.cluster_no)::INT
    FROM model_centres c WHERE {_SQUARED_DISTANCE} IS NOT NULL)"""

_LABELLED_CTE = f"""
    WITH points AS (
        SELECT *, {NEAREST_CENTRE} AS cluster_no
        FROM ({NORMALIZE_RFMS}) p JOIN (
            SELECT customer_id, count(*) AS payment_count, count(fraud_result) AS labels,
                count(*) FILTER (fraud_result = 1) AS frauds
            FROM payments GROUP BY 1) USING (customer_id)
    ), scores AS (
        SELECT cluster_no, sum(monetary * payment_count) / sum(payment_count) AS cluster_score,
            if(row_number() OVER (ORDER BY cluster_score DESC, cluster_no) = 1, 'Good', 'Bad') AS rfms_label
        FROM points WHERE cluster_no IS NOT NULL GROUP BY 1
    ), labelled AS (SELECT * FROM points JOIN scores USING (cluster_no))"""

LABEL_CUSTOMERS = f"{_LABELLED_CTE} SELECT customer_id, payment_count, cluster_no, cluster_score, rfms_label FROM labelled"

SEGMENT_PROFILE = f"""{_LABELLED_CTE}
    SELECT cluster_no, rfms_label, count(*) AS customer_count, sum(payment_count)::BIGINT AS payment_count,
        {format_each("avg(unscaled.{0}) AS mean_{0}", RFMS_COLUMNS)},
        sum(frauds)::BIGINT AS fraud_count, sum(frauds) / nullif(sum(labels), 0) AS default_rate
    FROM labelled JOIN ({CUSTOMER_RFMS}) unscaled USING (customer_id) GROUP BY 1, 2"""

_GRID_CELL = """if(min({0}) OVER () = max({0}) OVER (), 0, least(
    floor(20 * ({0} - min({0}) OVER ()) / (max({0}) OVER () - min({0}) OVER ()) + 1e-9), 19))::INT AS {0}_cell"""

SEGMENT_SCATTER = f"""{_LABELLED_CTE}
    SELECT rfms_label, recency_cell, monetary_cell, count(*) AS customer_count,
        sum(payment_count)::BIGINT AS payment_count
    FROM (SELECT *, {format_each(_GRID_CELL, ("recency", "monetary"))} FROM labelled) GROUP BY ALL"""
