-- The means to rank. Each scenario of a patient and hand is ranked on its own.
-- uses: usual_means
SELECT * FROM usual_means
