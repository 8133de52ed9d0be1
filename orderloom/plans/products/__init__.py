"""Product analytics jobs: best-seller rankings and market basket analysis."""
