['carat', 'cut', 'color', 'clarity', 'depth_pct', 'table_pct', 'x', 'y', 'z']
