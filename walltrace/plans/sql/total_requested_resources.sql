SELECT dataset, job_id, run_count,
       CAST(coalesce(req_walltime, 0) + coalesce(req_cput, 0) + coalesce(req_pcput, 0) + coalesce(req_nodect, 0)
            + coalesce(req_ncpus, 0) + coalesce(req_mpiprocs, 0) AS DOUBLE) + coalesce(req_mem, 0.0) AS req_total
FROM job_history
