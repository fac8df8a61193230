-- The ten greatest raw heights above five metres.
SELECT row_number() OVER (ORDER BY ceiling_height DESC, last_price DESC NULLS LAST,
                          total_area DESC NULLS LAST, locality_name NULLS LAST)::INT AS height_rank,
       ceiling_height, last_price, total_area, locality_name
FROM $raw_listings WHERE ceiling_height > 5 QUALIFY height_rank <= 10
