-- The latest figures of the selected brands in countries that have a region.
-- uses: visibility_latest, brand_selection, mapped_regions
SELECT v.*, m.region
FROM visibility_latest v
JOIN brand_selection b ON b.market = v.market AND b.asset = v.asset
JOIN mapped_regions m ON m.country_key = lower(trim(v.country, $ws))
