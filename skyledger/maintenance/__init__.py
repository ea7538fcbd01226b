"""Forecast table maintenance: repairs, backfills, retention and derived summaries."""
