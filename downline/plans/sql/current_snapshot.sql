SELECT * FROM performance WHERE state = 1
