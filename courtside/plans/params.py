"""Default job parameters.

Training and backtests look back from a cut date; scoring looks ahead from
``now``. Every job takes these as keyword arguments, so a scheduler passes the
day's values; the defaults are a fixed replay point for repeatable runs.
"""

TRAINING_CUT = "2021-09-01 00:00:00"
SCORING_CUT = "2021-10-02 00:00:00"
REPLAY_FIRST = "2021-08-21 00:00:00"
BACKTEST_MONTHS = ("2020-10", 12)
LOOKBACK_DAYS = 365
HORIZON_DAYS = 92
RECENT_DAYS = 1000
SEARCH_DAY = "2021-06-12"
SEARCH_EVENT = "Tri-Court National Series"
GAME_ID_PREFIX = "  A3"
TOURNAMENT_PREFIX = " tri-"
TEAM_PREFIX = "kalverno"
PAGE_INDEX = 3
PAGE_SIZE = 20
TOP_N = 1000
SAVED_CUTS = ("2021-03-01", "2021-06-01", "2021-09-01")
SUBSET_DIVISIONS = ("Open", "Pro", "Men Open")
