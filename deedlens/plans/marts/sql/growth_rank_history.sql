-- uses: growth_rankings
SELECT
    this.as_of_year, this.city, this.region_en, this.region_ar,
    this.latest_year, this.transaction_cagr, this.growth_rank,
    earlier.growth_rank AS previous_rank
FROM growth_rankings AS this
LEFT JOIN growth_rankings AS earlier
    ON earlier.as_of_year = this.as_of_year - 1
    AND earlier.city = this.city
    AND earlier.region_en = this.region_en
    AND earlier.region_ar IS NOT DISTINCT FROM this.region_ar
WHERE this.as_of_year IS NOT NULL
