['carat', 'depth_pct', 'table_pct', 'volume', 'cut', 'color', 'clarity']
