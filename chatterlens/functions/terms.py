"""Word lists and key aliases that define the recap's text signals.

These values are part of the metric definitions: changing one changes
the numbers a recap reports.
"""

# Positive tone terms, matched as substrings of the lower-cased message.
POSITIVE_TERMS = ("lol", "lmao", "haha", "nice", "awesome", "love", "great",
                  "thanks", "happy")
# Extra positive terms of the older (legacy) rules.
POSITIVE_TERMS_LEGACY = POSITIVE_TERMS + ("yay", "cool")

# Negative tone terms; "whatever" matches "hate" on purpose.
NEGATIVE_TERMS = ("hate", "terrible", "awful", "stupid", "worst", "angry")
NEGATIVE_TERMS_LEGACY = NEGATIVE_TERMS + ("ugh", "wtf")

# Correcting phrases counted as "voice of reason".
CORRECTING_TERMS = ("actually", "technically")
CORRECTING_TERMS_LEGACY = CORRECTING_TERMS + ("to be fair", "in fact")

# Stop words of the word ranking.  Only words longer than four characters
# can matter, because shorter tokens are dropped before this list applies.
STOP_WORDS = ("https", "http", "the", "and", "for", "are", "with", "that",
              "this", "from", "have", "been", "were", "their", "would",
              "there", "could", "about", "just", "like", "what", "when",
              "make", "time")

# Keys a message's send time may be stored under, in priority order.
TIMESTAMP_ALIASES = ("Timestamp", "timestamp", "Date", "date",
                     "PulledTimestamp", "pulledTimestamp", "Pulled Timestamp",
                     "pulled timestamp", "PulledDate", "pulledDate",
                     "Pulled Date", "pulled date", "pulled_at", "pulledAt")

# Custom emoji tag as written in message text: <:name:id> or <a:name:id>.
EMOJI_TAG_PATTERN = r"<a?:[^:]+:[0-9]+>"
# Same tag with the name captured, used by the older first-tag ranking.
EMOJI_NAME_PATTERN = r"<a?:([^:]+):[0-9]+>"
# Whole-token form of a custom emoji tag, dropped from the word ranking.
# [^\n] and \z keep Java regex from treating \r or a final newline as
# line ends.
EMOJI_TOKEN_PATTERN = r"^<a?:[^\n]+:[0-9]+>\z"

WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                 "Saturday", "Sunday")
