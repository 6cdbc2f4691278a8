"""Apply the shop's write rules to an entire change log in one batch."""
