SELECT league_id, season, mode, player,
    if(isfinite(min), min, NULL) AS min, if(isfinite(pts), pts, NULL) AS pts,
    if(isfinite(reb), reb, NULL) AS reb, if(isfinite(ast), ast, NULL) AS ast,
    if(isfinite(fg3_pct), fg3_pct, NULL) AS fg3_pct, if(isfinite(fg2_pct), fg2_pct, NULL) AS fg2_pct,
    if(isfinite(ft_pct), ft_pct, NULL) AS ft_pct
FROM stored_box
