"""Models trained and applied across a cluster: the feed-forward lightning network, its
attributions, and the additive baseline."""
