"""DataFrame-to-DataFrame operators: encoding, k-means, the segment tree,
profiles and report views."""
