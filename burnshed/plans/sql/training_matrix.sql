SELECT huc_id,
       if(isfinite(pct_high_severity), pct_high_severity, 0) AS pct_high_severity,
       if(isfinite(mean_dnbr), mean_dnbr, 0) AS mean_dnbr,
       if(isfinite(slope_p90), slope_p90, 0) AS slope_p90,
       if(isfinite(slope_p75), slope_p75, 0) AS slope_p75,
       if(isfinite(slope_mean), slope_mean, 0) AS slope_mean,
       if(isfinite(tri_mean), tri_mean, 0) AS tri_mean,
       if(isfinite(elevation_range), elevation_range, 0) AS elevation_range,
       if(isfinite(max_accum_24h_mm), max_accum_24h_mm, 0) AS max_accum_24h_mm,
       if(isfinite(max_accum_72h_mm), max_accum_72h_mm, 0) AS max_accum_72h_mm,
       coalesce(precip_exceedance_flag, 0)::DOUBLE AS precip_exceedance_flag,
       if(isfinite(burn_area_km2), burn_area_km2, 0) AS burn_area_km2,
       (huc_id IN ${flow_basins})::INTEGER AS debris_flow
FROM past_basins
