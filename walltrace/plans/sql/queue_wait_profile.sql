SELECT dataset, queue, CAST(count(*) AS BIGINT) AS jobs,
       avg(start_time - qtime) AS avg_wait,
       avg(CASE WHEN used_walltime IS NULL OR start_time IS NULL OR qtime IS NULL THEN NULL
                ELSE greatest(((start_time - qtime) + used_walltime) / CAST(greatest(used_walltime, 10) AS DOUBLE), 1.0) END) AS avg_bsld,
       count(*) FILTER (WHERE used_walltime > req_walltime) / CAST(count(*) AS DOUBLE) AS underpred_share
FROM job_history GROUP BY 1, 2
