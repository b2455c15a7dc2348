-- The uptime calculations as Spark SQL table functions over the measurements table.
-- Minute rows are gathered per device and hour before the shuffle, so a busy device weighs no more on
-- a task than any other.

-- Every device ever seen with every word: up to 60 ticks of one hour, numbered in time order. Bit
-- 59 - place of `reported` says whether the device has a row at that tick. Devices are dealt into
-- stripes, and each stripe gets its own copy of the words.
CREATE OR REPLACE TEMPORARY FUNCTION fleet_words(since TIMESTAMP, until TIMESTAMP)
RETURNS TABLE (du_id BIGINT, word BIGINT, times ARRAY<TIMESTAMP>, reported BIGINT)
RETURN
WITH reports AS (
    SELECT datetime, du_id, unix_micros(datetime) - pmod(unix_micros(datetime), {hour}) AS hour
    FROM {table}
    WHERE datetime BETWEEN since AND until
),
ticks AS (
    SELECT *, hour + (row_number() OVER (PARTITION BY hour ORDER BY datetime) - 1) div 60 AS word
    FROM (SELECT DISTINCT hour, datetime FROM reports)
),
words AS (
    SELECT *, explode(sequence(0, {partitions} - 1)) AS stripe
    FROM (SELECT hour, word, sort_array(collect_list(datetime)) AS times FROM ticks GROUP BY hour, word)
),
fleet AS (
    SELECT /*+ REPARTITION({partitions}, stripe) */ du_id, pmod(hash(du_id), {partitions}) AS stripe
    FROM (SELECT DISTINCT du_id FROM {table})
),
own AS (SELECT du_id, hour, collect_list(datetime) AS seen FROM reports GROUP BY du_id, hour),
compared AS (
    SELECT /*+ MERGE(words, own), REPARTITION({partitions}, du_id) */
           du_id, word, times, array_except(times, seen) AS missed
    FROM fleet JOIN words USING (stripe) LEFT JOIN own USING (du_id, hour)
)
SELECT du_id, word, times,
       coalesce(aggregate(missed, shiftleft(shiftleft(1L, size(times)) - 1, 60 - size(times)),
                          (bits, tick) -> bits - shiftleft(1L, int(60 - array_position(times, tick)))), 0)
FROM compared;

CREATE OR REPLACE TEMPORARY FUNCTION stored_uptime_series(start_ts TIMESTAMP, end_ts TIMESTAMP)
RETURNS TABLE (dt TIMESTAMP, du STRING, uptime DECIMAL(20, 6))
RETURN
SELECT datetime, string(du_id), coalesce(uptime, 0) FROM {table} WHERE datetime BETWEEN start_ts AND end_ts
UNION ALL
SELECT tick, string(du_id), 0
FROM fleet_words(start_ts, end_ts) LATERAL VIEW posexplode(times) AS place, tick
WHERE bit_get(reported, 59 - place) = 0;

-- A streak is the number of ones at the low end of some bits: the ticks present in a row up to a place.
CREATE OR REPLACE TEMPORARY FUNCTION running_uptime(startdate TIMESTAMP DEFAULT TIMESTAMP '{default_start}Z')
RETURNS TABLE (dt TIMESTAMP, du BIGINT, uptime DECIMAL(20, 6))
RETURN
WITH words AS (
    SELECT *, shiftright(reported, 60 - size(times)) AS whole, bit_count(whole & ~(whole + 1)) AS closing_streak
    FROM fleet_words(timestamp_micros(unix_micros(startdate) - {look_back} + 1), {end_of_time})
),
linked AS (SELECT *, lag(closing_streak, 1, 0) OVER (PARTITION BY du_id ORDER BY word) > 0 AS continues FROM words),
carried AS (
    SELECT du_id, times, reported, continues,
           max(if(continues AND closing_streak = size(times), NULL, get(times, size(times) - closing_streak)))
               OVER (PARTITION BY du_id ORDER BY word ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_start
    FROM linked
),
cells AS (
    SELECT du_id, tick,
           shiftright(reported, 59 - place) AS so_far,
           bit_count(so_far & ~(so_far + 1)) AS streak,
           if(continues AND streak > place, last_start, times[place - greatest(streak - 1, 0)]) AS started
    FROM carried LATERAL VIEW posexplode(times) AS place, tick
)
SELECT tick, du_id, (unix_micros(tick) - unix_micros(started)) * 0.000001 FROM cells;

-- A step leads from a tick to the next. A device earns the steps that its own readings also make, so only
-- the hours in which it has any are looked at. A credited step spans at most the turn of one hour.
-- Readings meet ticks by slot. The whole minutes of an hour share one and any other tick has its own, so a slot
-- holds at most 60 ticks however crowded the hour. Only the edges of a device's stretches leave their slot.
CREATE OR REPLACE TEMPORARY FUNCTION uptime_in_range(start_time TIMESTAMP, end_time TIMESTAMP)
RETURNS TABLE (du BIGINT, uptime_seconds DECIMAL(20, 6), uptime_percentage DECIMAL(5, 2))
RETURN
WITH reports AS (
    SELECT du_id, temperature, unix_micros(datetime) AS moment, moment - pmod(moment, {hour}) AS hour,
           if(pmod(moment, {minute}) = 0, hour, moment) AS slot
    FROM {table}
    WHERE datetime BETWEEN start_time AND end_time
),
linked AS (
    SELECT *, lag(moment) OVER (PARTITION BY hour ORDER BY moment) AS before,
           lead(moment) OVER (PARTITION BY hour ORDER BY moment) AS after
    FROM (SELECT DISTINCT hour, slot, moment FROM reports)
),
slots AS (SELECT slot, collect_list(struct(moment, before, after)) AS ticks FROM linked GROUP BY hour, slot),
measured AS (
    SELECT du_id, hour, slot, collect_list(moment) AS own
    FROM reports
    WHERE temperature IS NOT NULL
    GROUP BY du_id, hour, slot
),
trimmed AS (
    SELECT /*+ MERGE(slots) */ du_id, hour, transform(
               filter(ticks, tick -> array_contains(own, tick.moment)
                   AND (array_contains(own, tick.before) AND array_contains(own, tick.after)) IS NOT TRUE),
               tick -> struct(tick.moment, tick.before, tick.after, array_contains(own, tick.after) AS goes_on)
           ) AS edges
    FROM measured JOIN slots USING (slot)
),
hours AS (SELECT du_id, hour, sort_array(flatten(collect_list(edges))) AS edges FROM trimmed GROUP BY du_id, hour),
inside AS (
    SELECT du_id, hour, edges[0].moment AS earliest,
           if(edges[0].before IS NULL, earliest, NULL) AS opening,
           if(element_at(edges, -1).after IS NULL, element_at(edges, -1).moment, NULL) AS closing,
           aggregate(
               zip_with(edges, slice(edges, 2, size(edges)),
                        (edge, next) -> if(edge.goes_on OR edge.after = next.moment, next.moment - edge.moment, 0)),
               0L, (total, stretch) -> total + stretch
           ) AS credit
    FROM hours
),
turns AS (SELECT *, opening - lag(closing) OVER (PARTITION BY du_id ORDER BY hour) AS turn FROM inside),
credits AS (
    SELECT du_id, min(earliest) AS earliest, sum(credit + if(turn < {uncredited_step}, turn, 0)) AS credit
    FROM turns
    GROUP BY du_id
),
fleet AS (
    SELECT du_id, (SELECT array(min(moment), max(moment)) FROM reports) AS ends
    FROM (SELECT DISTINCT du_id FROM {table})
),
totals AS (
    SELECT du_id,
           coalesce(credit + if(earliest = ends[0], {first_tick_credit}, 0), 0) * 0.000001 AS seconds,
           (ends[1] - ends[0] + {first_tick_credit}) * 0.000001 AS span
    FROM fleet LEFT JOIN credits USING (du_id)
)
SELECT du_id, seconds, coalesce((20000 * seconds + span) div (2 * span) * 0.01, 0) FROM totals;

CREATE OR REPLACE TEMPORARY FUNCTION time_to_next_sample()
RETURNS TABLE (date TIMESTAMP, du BIGINT, uptime_seconds DECIMAL(20, 6))
RETURN
WITH reports AS (SELECT datetime, du_id, unix_micros(datetime) div {hour} AS hour FROM {table}),
hours AS (
    SELECT du_id, hour, lead(min(datetime)) OVER (PARTITION BY du_id ORDER BY hour) AS resumed
    FROM reports
    GROUP BY du_id, hour
),
steps AS (
    SELECT /*+ MERGE(hours) */ datetime, du_id,
           coalesce(lead(datetime) OVER (PARTITION BY du_id, hour ORDER BY datetime), resumed, datetime) AS next_time
    FROM reports JOIN hours USING (du_id, hour)
)
SELECT datetime, du_id, (unix_micros(next_time) - unix_micros(datetime)) * 0.000001 FROM steps;
