-- The pixels that lie on their grid, with the bounds of their cell.
SELECT rated_pixels.*, x0 + cx * dx AS west, x0 + (cx + 1) * dx AS east,
       y0 - cy * dy AS north, y0 - (cy + 1) * dy AS south
FROM rated_pixels JOIN grids USING (grid_id)
WHERE cx BETWEEN 0 AND nx - 1 AND cy BETWEEN 0 AND ny - 1
