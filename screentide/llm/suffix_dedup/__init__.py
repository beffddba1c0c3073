"""Remove passages that occur in an earlier document, using distributed prefix doubling.

`prefixes` ranks suffixes by their first 32 bytes. `doubling` extends this to 63, 125, ... bytes
until the suffixes are unique or the minimum repeat length is reached. Suffixes that still share a
rank have the same prefix. `screening` prefilters provably unique suffixes, `blocks` stores the
bytes, `anchors` groups adjacent substrings, and `removal` converts the ranks into spans and
deduplicated texts.
"""
