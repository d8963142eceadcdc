"""Structured Streaming jobs: the current-lines table kept from the odds
feed, and expected-value pricing of incoming requests.

Both write each micro-batch to a folder named by its batch id with
overwrite, so a batch replayed after a failure replaces its own output and
the checkpoint makes a restart resume exactly where the last committed
batch ended.
"""
