"""DataFrame operators of the study: cleaning, ranking, cohorts, daily series, profiles and corrections."""
