WITH basins AS (
    SELECT fire_id, huc_id, huc_id IN ${flow_basins} AS had_flow,
           (row_number() OVER (fire ORDER BY huc_id) - 1) * least(count(*) OVER fire, 5) // count(*) OVER fire AS cv_fold
    FROM past_basins WINDOW fire AS (PARTITION BY fire_id)
), blocks AS (
    SELECT fire_id, cv_fold, min(huc_id) AS first_huc_id, max(huc_id) AS last_huc_id,
           count(*) AS n_test, count(*) FILTER (WHERE had_flow) AS n_test_positive
    FROM basins GROUP BY ALL
), folds AS (
    SELECT *, (sum(n_test) OVER fire - n_test)::BIGINT AS n_train,
           (sum(n_test_positive) OVER fire - n_test_positive)::BIGINT AS n_train_positive
    FROM blocks WINDOW fire AS (PARTITION BY fire_id)
)
SELECT *, least(n_train_positive, n_train - n_train_positive) >= 3 AS is_modelled FROM folds
