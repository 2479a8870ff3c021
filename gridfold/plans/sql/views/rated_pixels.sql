-- The pixels of listed images, and whether their quality word passes.
SELECT *, coalesce(CASE WHEN product IN ('mod16', 'mod17') THEN qa & 25 = 0
                        WHEN product IN ('mod13', 'myd13') THEN qa & 3 = 0
                        ELSE true END, false) AS passes
FROM scene_pixels JOIN scenes USING (scene_id)
