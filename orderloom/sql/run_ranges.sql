SELECT
    run_id,
    job_name,
    run_at,
    coalesce(
        start_arg, if(job_name = 'order_ledger', date_trunc('month', run_at), run_at::DATE - 30)
    )::TIMESTAMP AS range_start,
    coalesce(end_arg, run_at::DATE + 1)::TIMESTAMP AS range_end
FROM sync_runs
