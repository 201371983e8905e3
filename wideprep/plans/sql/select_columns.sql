-- Four columns of samples in the order named.
SELECT v02, y, sample_id, k03 FROM samples
