"""DuckDB reference SQL used by the tests to verify the contract and lineage queries."""

from assayer.catalog.standard import COLUMN_KEYS, MODEL_KEYS, SEMANTIC_TYPES
from assayer.quality.sql import RULE_OUTCOMES
from assayer.sql_parts import try_parse_json

_NUMERIC_TYPES = ("BIGINT", "UBIGINT", "DOUBLE")


def _typed_value_sql(value: str, path: str, *types: str) -> str:
    return f"if(json_type({value}, '$.{path}') IN {list(types or ['VARCHAR'])}, {value} ->> '$.{path}', NULL)"


def _array_sql(value: str, path: str) -> str:
    return f"if(json_type({value}, '$.{path}') = 'ARRAY', json_extract({value}, '$.{path}[*]'), [])"


def _missing_keys_sql(value: str, required: list[str]) -> str:
    return f"[key FOR key IN {sorted(required)} IF NOT json_exists({value}, '$.meta.' || key)]"


_MODEL_COLUMN_CTES = f"""model_items AS (
    SELECT *, {_typed_value_sql("model", "name")} AS model_name FROM (
        SELECT revision_id, doc_path, unnest({_array_sql("doc", "models")}) AS model,
               (generate_subscripts({_array_sql("doc", "models")}, 1) - 1)::INT AS model_pos
        FROM docs
    )
), column_items AS (
    SELECT *, {_typed_value_sql("col", "name")} AS column_name, {_typed_value_sql("col", "meta.semantic_type")} AS semantic_type FROM (
        SELECT *, unnest({_array_sql("model", "columns")}) AS col,
               (generate_subscripts({_array_sql("model", "columns")}, 1) - 1)::INT AS column_pos
        FROM model_items
    )
), models AS (FROM model_items WHERE json_type(model) = 'OBJECT'),
cols AS (FROM column_items WHERE json_type(col) = 'OBJECT')"""

_CURRENT_CONTRACT_CTES = f"""docs AS (
    SELECT *, {try_parse_json("body")} AS doc FROM contract_docs
    QUALIFY row_number() OVER (PARTITION BY doc_path ORDER BY revision_id DESC) = 1
), {_MODEL_COLUMN_CTES}"""

_VIOLATION_CTES = rf"""{_CURRENT_CONTRACT_CTES}, subjects AS (
    SELECT doc_path, coalesce(model_name, '<missing-model-name>') AS model_name, NULL AS column_name,
           model AS subject, {_missing_keys_sql("model", MODEL_KEYS)} AS missing
    FROM model_items
    UNION ALL
    SELECT doc_path, coalesce(model_name, '<missing-model-name>'), coalesce(column_name, '<missing-column-name>'),
           col, {_missing_keys_sql("col", COLUMN_KEYS)}
    FROM column_items
), violations(doc_path, model_name, column_name, rule_name, detail) AS (
    SELECT doc_path, model_name, column_name, 'missing_keys', array_to_string(missing, ',')
    FROM subjects WHERE len(missing) > 0
    UNION ALL SELECT doc_path, model_name, column_name, 'missing_meta', NULL
    FROM subjects WHERE json_type(subject, '$.meta') IS DISTINCT FROM 'OBJECT'
    UNION ALL SELECT doc_path, model_name, NULL, 'columns_not_list', NULL
    FROM subjects WHERE column_name IS NULL AND json_type(subject, '$.columns') <> 'ARRAY'
    UNION ALL
    SELECT doc_path, model_name, column_name, 'invalid_semantic_type', {_typed_value_sql("subject", "meta.semantic_type")} AS text
    FROM subjects WHERE column_name IS NOT NULL AND (
        text NOT IN {["", *SEMANTIC_TYPES]} OR {_typed_value_sql("subject", "meta.semantic_type", "BOOLEAN")} = 'true'
        OR {_typed_value_sql("subject", "meta.semantic_type", *_NUMERIC_TYPES)}::DOUBLE <> 0
    )
    UNION ALL SELECT doc_path, NULL, NULL, 'models_not_list', NULL FROM docs WHERE json_type(doc, '$.models') <> 'ARRAY'
    UNION ALL SELECT doc_path, NULL, NULL, 'unreadable', NULL
    FROM docs WHERE json_type(doc) IS DISTINCT FROM 'OBJECT' AND NOT regexp_full_match(body, '\s*')
)"""

_LINEAGE_CTES = f"""{_CURRENT_CONTRACT_CTES}, named AS (FROM models WHERE model_name IS NOT NULL), mentions AS (
    SELECT model_name, unnest({_array_sql("model", "meta.downstream_models")}) AS other, 'upstream' AS side FROM named
    UNION ALL SELECT model_name, unnest({_array_sql("model", "meta.upstream_models")}), 'downstream' FROM named
), edges AS (
    SELECT if(side = 'upstream', model_name, other ->> '$') AS upstream_model,
           if(side = 'upstream', other ->> '$', model_name) AS downstream_model,
           if(count(DISTINCT side) = 2, 'both', min(side)) AS declared_by
    FROM mentions WHERE json_type(other) = 'VARCHAR' GROUP BY 1, 2
)"""

_REACHABILITY_CTES = f"""{_LINEAGE_CTES}, reach(upstream_model, downstream_model, hops) USING KEY (upstream_model, downstream_model) AS (
    SELECT upstream_model, downstream_model, 1 FROM edges
    UNION ALL
    SELECT DISTINCT r.upstream_model, e.downstream_model, hops + 1
    FROM reach r JOIN edges e ON e.upstream_model = r.downstream_model
    WHERE NOT EXISTS (
        FROM recurring.reach seen
        WHERE seen.upstream_model = r.upstream_model AND seen.downstream_model = e.downstream_model
    )
)"""

CONTRACT_CATALOG = f"""
    WITH {_CURRENT_CONTRACT_CTES}
    SELECT doc_path, model_pos, column_pos, coalesce(model_name, '<missing-model-name>') AS model_name,
           coalesce(column_name, '<missing-column-name>') AS column_name,
           {_typed_value_sql("model", "meta.layer")} AS layer, {_typed_value_sql("model", "meta.owner_team")} AS owner_team,
           semantic_type, {_typed_value_sql("col", "meta.unit")} AS unit,
           {_typed_value_sql("col", "meta.nullable", "BOOLEAN")}::BOOLEAN AS is_nullable,
           {_typed_value_sql("col", "meta.valid_min", *_NUMERIC_TYPES)}::DOUBLE AS valid_min
    FROM cols
"""

CONTRACT_AUDIT = f"WITH {_VIOLATION_CTES} SELECT * FROM violations"

CONTRACT_VERDICT = f"""
    WITH {_VIOLATION_CTES}
    SELECT split_part(doc_path, '/', 1) AS project_name, count(*) AS doc_count,
           count(*) FILTER (failing) AS failing_docs, min(doc_path) FILTER (failing) AS first_failing_path,
           NOT bool_or(failing) AS passed
    FROM (SELECT doc_path, doc_path IN (SELECT doc_path FROM violations) AS failing FROM docs) GROUP BY 1
"""

CONTRACT_REPORT = f"""
    WITH {_VIOLATION_CTES}
    SELECT *, doc_count > 0 AND violation_count = 0 AS passed FROM (
        SELECT (SELECT count(*) FROM docs) AS doc_count, count(DISTINCT doc_path) AS failing_docs,
               count(*) AS violation_count
        FROM violations
    )
"""

CONTRACT_KEY_COVERAGE = f"""
    WITH {_CURRENT_CONTRACT_CTES}
    SELECT coalesce({_typed_value_sql("model", "meta.owner_team")}, '<unowned>') AS owner_team, subject_kind, meta_key,
           count(*) AS subject_count, count(*) FILTER (NOT json_exists(subject, '$.meta.' || meta_key)) AS missing_count
    FROM (
        SELECT model, 'model' AS subject_kind, model AS subject, unnest({MODEL_KEYS}) AS meta_key FROM models
        UNION ALL SELECT model, 'column', col, unnest({COLUMN_KEYS}) FROM cols
    ) GROUP BY ALL
"""

CONTRACT_VOCABULARY = f"""
    WITH {_CURRENT_CONTRACT_CTES}
    SELECT semantic_type, count(*) AS column_count, count(DISTINCT doc_path) AS doc_count,
           semantic_type IN {SEMANTIC_TYPES} AS allowed,
           [kind FOR kind IN {SEMANTIC_TYPES}
            IF kind <> semantic_type AND kind = lower(regexp_extract(semantic_type, '^ *([A-Za-z_]+) *$', 1))
           ][1] AS suggestion
    FROM cols WHERE semantic_type <> '' GROUP BY semantic_type
"""

CONTRACT_ENFORCEMENT = f"""
    WITH {_CURRENT_CONTRACT_CTES}, rules AS MATERIALIZED (
        SELECT row_number() OVER () AS rule_id, doc_path, model_name AS target_table, rule_kind,
               [column_name] AS target_columns, {_typed_value_sql("col", "meta.valid_min", *_NUMERIC_TYPES)}::DOUBLE AS valid_min
        FROM (SELECT *, unnest(['not_null', 'min']) AS rule_kind FROM cols)
        WHERE model_name IN ('api_responses', 'silver_rows', 'gold_metrics') AND column_name IS NOT NULL
          AND if(rule_kind = 'min', valid_min IS NOT NULL, {_typed_value_sql("col", "meta.nullable", "BOOLEAN")} = 'false')
    ), {RULE_OUTCOMES}
    SELECT doc_path, target_table AS model_name, target_columns[1] AS column_name, rule_kind AS check_name,
           failures, verdict
    FROM outcomes
"""

CONTRACT_DRIFT = f"""
    WITH docs AS (
        SELECT *, lag(revision_id) OVER (PARTITION BY doc_path ORDER BY revision_id) AS previous_id
        FROM (SELECT DISTINCT *, {try_parse_json("body")} AS doc FROM contract_docs) WHERE json_type(doc, '$.models') = 'ARRAY'
    ), {_MODEL_COLUMN_CTES}, defined AS (
        SELECT revision_id AS defined_in, model_name, column_name,
               [{", ".join(_typed_value_sql("col", f"meta.{key}", "VARCHAR", "BOOLEAN") for key in COLUMN_KEYS[:3])}] AS meta
        FROM cols WHERE model_name IS NOT NULL AND column_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY revision_id, model_name, column_name ORDER BY model_pos, column_pos) = 1
    ), sides AS (
        SELECT revision_id, model_name, column_name, doc_path, older.meta AS old_meta, newer.meta AS new_meta
        FROM (FROM docs JOIN defined ON defined_in = previous_id) older
        FULL JOIN (FROM docs JOIN defined ON defined_in = revision_id WHERE previous_id IS NOT NULL) newer
        USING (revision_id, doc_path, model_name, column_name)
    )
    SELECT * FROM (
        SELECT revision_id, model_name, column_name, unnest({COLUMN_KEYS[:3]}) AS change_kind, doc_path,
               unnest(old_meta) AS old_value, unnest(new_meta) AS new_value
        FROM sides WHERE old_meta IS NOT NULL AND new_meta IS NOT NULL
    ) WHERE old_value IS DISTINCT FROM new_value
    UNION ALL
    SELECT revision_id, model_name, column_name, if(old_meta IS NULL, 'added', 'removed'), doc_path, NULL, NULL
    FROM sides WHERE old_meta IS NULL OR new_meta IS NULL
"""

LINEAGE_EDGE_AUDIT = f"""
    WITH {_LINEAGE_CTES}
    SELECT *, upstream_model IN (SELECT model_name FROM named) AS upstream_defined,
           downstream_model IN (SELECT model_name FROM named) AS downstream_defined
    FROM edges
"""

LINEAGE_IMPACT = f"WITH RECURSIVE {_REACHABILITY_CTES} SELECT * FROM reach WHERE upstream_model <> downstream_model"

LINEAGE_REFRESH_WAVES = f"""
    WITH RECURSIVE {_REACHABILITY_CTES}, cyclic AS (
        SELECT upstream_model FROM reach WHERE upstream_model = downstream_model
    ), nodes AS (
        SELECT model_name,
               CASE WHEN model_name IN (FROM cyclic) THEN 'cyclic'
                    WHEN model_name IN (SELECT downstream_model FROM reach JOIN cyclic USING (upstream_model))
                    THEN 'blocked' ELSE 'ready' END AS readiness
        FROM (SELECT model_name FROM named UNION SELECT unnest([upstream_model, downstream_model]) FROM edges)
    ), walks AS (
        SELECT model_name, 0 AS steps FROM nodes WHERE readiness = 'ready'
        UNION
        SELECT n.model_name, steps + 1
        FROM walks w JOIN edges ON upstream_model = w.model_name
        JOIN nodes n ON n.model_name = downstream_model AND readiness = 'ready'
    )
    SELECT model_name, readiness, max(steps) AS wave FROM nodes LEFT JOIN walks USING (model_name) GROUP BY ALL
"""

LINEAGE_PII_EXPOSURE = f"""
    WITH RECURSIVE {_REACHABILITY_CTES}, origins AS (
        SELECT model_name FROM named WHERE {_typed_value_sql("model", "meta.pii", "BOOLEAN")} = 'true'
    )
    SELECT downstream_model AS model_name, upstream_model AS nearest_source, hops FROM reach
    WHERE upstream_model IN (FROM origins) AND downstream_model IN (SELECT model_name FROM named EXCEPT FROM origins)
    QUALIFY row_number() OVER (PARTITION BY downstream_model ORDER BY hops, upstream_model) = 1
"""
