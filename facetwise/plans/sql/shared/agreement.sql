-- Bit j is set if input j lies within the leaf's bounds.
(i0 > l0 AND i0 <= h0)::INT + 2 * (i1 > l1 AND i1 <= h1)::INT + 4 * (i2 > l2 AND i2 <= h2)::INT
+ 8 * (i3 > l3 AND i3 <= h3)::INT + 16 * (i4 > l4 AND i4 <= h4)::INT + 32 * (i5 > l5 AND i5 <= h5)::INT
+ 64 * (i6 > l6 AND i6 <= h6)::INT
