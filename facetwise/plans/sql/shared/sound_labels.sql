FROM ($sound_stones) UNPIVOT (label FOR grade IN (cut, color, clarity))
