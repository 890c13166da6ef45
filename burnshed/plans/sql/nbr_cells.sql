SELECT fire_id, phase, row_idx, col_idx, nbr FROM ${burn_ratios}
