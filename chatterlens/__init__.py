"""chatterlens: chat-archive activity analytics on Apache Spark.

Reads exported chat archives (their entries, or an already converted
message table), cleans them into one message table keyed by account, and
computes per-account activity recaps: volume, calendar patterns, streaks,
bursts, favourite channels, words and emoji, tone signals, and the rates
and highlights derived from them.  Every operator is a plain
DataFrame-to-DataFrame function, so Catalyst plans the whole job.
"""

from chatterlens.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
