SELECT * FROM benchmark
