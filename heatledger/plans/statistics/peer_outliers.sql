WITH centred AS (
    SELECT *, median(t_observed_excess) OVER (PARTITION BY defect_type_id, load_factor_range) AS peer_median
    FROM graded_steps
    WHERE load_factor IS NOT NULL AND t_observed_excess IS NOT NULL
)
SELECT step_id, defect_type_id, load_factor_range, t_observed_excess, peer_median,
       median(abs(t_observed_excess - peer_median)) OVER peers AS peer_mad, criticality
FROM centred
WINDOW peers AS (PARTITION BY defect_type_id, load_factor_range)
QUALIFY count(*) OVER peers >= 10 AND t_observed_excess - (peer_median + 6 * peer_mad) > 0.001
